"""Tests for models trained on message traffic, evaluated against held-out rows or ground truth."""

from collections import Counter
from datetime import datetime

from fixlake.plans import dictionaries, triage
from tests.comparing import assert_same_rows
from tests.made_up.files import make_heartbeat
from tests.made_up.lake import protocol, make_config_tables, write_lake
from tests.made_up.messages import MessageGenerator
from tests.plain import wire
from tests.plain.lake import ReferenceLake, group_by
from tests.plain.protocol import Dictionary, Protocol


def test_classifier_predicts_causes_of_held_out_rows(spark, sample_dir):
    rows = triage.quarantine_cause_classifier(spark, sample_dir).collect()
    held_out = [row for row in rows if row.split == "test"]
    assert len(rows) == len(ReferenceLake(sample_dir).rows("stored_quarantine"))
    assert held_out and all(row.row_num % 5 == 0 for row in held_out)
    assert sum(
        row.predicted_cause == row.review_cause for row in held_out
    ) >= 0.75 * len(held_out)
    assert all(0 < row.confidence <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [("VELDRA", "a", n, None, datetime(2025, 3, 1), "other") for n in (5, 10)]
    data_dir = write_lake(tmp_path, stored_quarantine=rows, **make_config_tables())
    predictions = triage.quarantine_cause_classifier(spark, data_dir).collect()
    assert [row[-3:] for row in predictions] == [("test", None, None)] * 2


def test_classifier_supports_more_than_100_classes(spark, tmp_path):
    causes = [f"cause {n}" for n in [*range(101), 77]]
    rows = [
        ("VELDRA", "a", 1, "made up", datetime(2025, 3, 1), cause) for cause in causes
    ]
    data_dir = write_lake(tmp_path, stored_quarantine=rows, **make_config_tables())
    predictions = triage.quarantine_cause_classifier(spark, data_dir).collect()
    assert [row.predicted_cause for row in predictions] == ["cause 77"] * 102


def test_clusters_match_labels_and_are_deterministic(spark, sample_dir):
    rows, rerun_rows = (
        sorted(triage.quarantine_clusters(spark, sample_dir).collect()) for _ in "12"
    )
    cluster_ids = {(row.exchange_name, row.fix_message): row.cluster_id for row in rows}
    examples = sorted(row.cluster_id for row in rows if row.is_example)
    assert (
        rows == rerun_rows
        and examples == sorted(set(cluster_ids.values()))
        and examples[-1] < 12
    )
    quarantine = ReferenceLake(sample_dir).rows("stored_quarantine")
    non_blank = [row for row in quarantine if wire.trimmed(row.fix_message)]
    labelled = [row for row in non_blank if row.review_cause]
    clusters = group_by(
        labelled, lambda row: cluster_ids[row.exchange_name, row.fix_message]
    )
    majority_count = sum(
        max(Counter(row.review_cause for row in members).values())
        for _, members in clusters
    )
    assert sum(row.row_count for row in rows) == len(non_blank)
    assert majority_count >= 0.65 * len(labelled)


def test_injected_file_anomalies_are_flagged(spark, tmp_path):
    generator = MessageGenerator(protocol("/dict/alpha.xml"), seed=1)

    def generate_baseline(size):
        return [wire.build_message("FIX.4.4", generator.body()) for _ in range(size)]

    files = {f"usual{n}": generate_baseline(90 + n) for n in range(20)} | {
        "size": generate_baseline(3),
        "message mix": [make_heartbeat("only")] * 100,
        "faults": [text[:-2] + "x\x01" for text in generate_baseline(100)],
    }
    lines = [
        (name, datetime(2025, 3, 1), text)
        for name, messages in files.items()
        for text in messages
    ]
    rows = [(n, "VELDRA", *line) for n, line in enumerate(lines)]
    scores_df = triage.file_anomaly_scores(
        spark, write_lake(tmp_path, log_lines=rows, **make_config_tables())
    )
    flagged = {
        row.file_path: row.main_factor for row in scores_df.collect() if row.anomalous
    }
    assert flagged == {name: name for name in ("size", "message mix", "faults")}


def test_dictionary_inference_lists_tags_of_non_live_exchanges(spark, tmp_path):
    common_fields = datetime(2025, 3, 1), make_heartbeat("x")
    lines = [
        (n, name, name, *common_fields) for n, name in enumerate(["VELDRA", "NEW"])
    ]
    data_dir = write_lake(tmp_path, log_lines=lines, **make_config_tables())
    inferred_df = dictionaries.dictionary_inference(spark, data_dir)
    expected = [("NEW", "0", tag) for tag in "8 9 35 49 56 34 52 58 10".split()]
    assert_same_rows(inferred_df.select("exchange_name", "msg_type", "tag"), expected)


def test_inferred_dictionaries_parse_held_out_logs(spark, sample_dir, tmp_path):
    lake = ReferenceLake(sample_dir)
    logs = [r for r in lake.logs if r.exchange_name in ("VELDRA", "KIRMEX", "OSTREL")]
    test_paths = set(sorted({record.file_path for record in logs})[::4])
    train_rows = [
        (r.line_id, r.exchange_name, r.file_path, r.landed_at, r.line_text)
        for r in logs
        if r.file_path not in test_paths
    ]
    data_dir = write_lake(tmp_path, log_lines=train_rows)
    drafts = dictionaries.dictionary_draft_files(spark, data_dir).collect()
    assert len(drafts) == 3
    for draft in drafts:
        inferred = Protocol(["draft"], [Dictionary(draft.dictionary_xml.encode())])
        test_logs = [
            r
            for r in logs
            if r.exchange_name == draft.exchange_name and r.file_path in test_paths
        ]
        match_count = sum(
            bool(inferred.parse(r.message).fault) == bool(r.fault) for r in test_logs
        )
        assert match_count >= 0.95 * len(test_logs), draft.exchange_name
