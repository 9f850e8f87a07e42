"""A small synthetic data lake with edge-case rows in every table."""

import json
from datetime import datetime, timedelta
from itertools import count
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from fixlake.sources.lake import SCHEMAS
from tests.made_up import dictionaries
from tests.made_up.messages import MessageGenerator
from tests.plain.protocol import Dictionary, Protocol
from tests.plain.wire import build_message

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Timestamps around the two 06:00 Chicago runs on either side of a daylight saving transition.
_LANDING_TIMES = [
    datetime(2025, 3, 8, 12),
    datetime(2025, 3, 8, 12, 0, 0, 1),
    datetime(2025, 3, 9, 11),
    datetime(2025, 3, 9, 11, 30),
    datetime(2025, 3, 12, 2, 30),
]


def protocol(*paths):
    files = dictionaries.dictionary_files()
    return Protocol(paths, [Dictionary(files[path]) for path in paths])


def write_lake(data_dir, **tables):
    """Write each given table (a list of tuples) as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in columns
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def make_config_tables():
    return {
        "exchange_configs": list(dictionaries.configs().items()),
        "dictionary_files": list(dictionaries.dictionary_files().items()),
    }


def make_edge_case_tables(seed=0):
    rng = Random(seed)
    single_gen = MessageGenerator(protocol("/dict/alpha.xml"), seed)
    dual_gen = MessageGenerator(
        protocol("/dict/transport.xml", "/dict/application.xml"), seed + 1
    )
    log_generators = {
        "VELDRA": single_gen,
        "O'Dual": dual_gen,
        "CYCLIC": single_gen,
        "STRAY": dual_gen,
        "MARVOX": dual_gen,
    }
    csv_generators = {"VELDRA_DC": single_gen, "MARVOX": dual_gen, "STRAY": dual_gen}
    return make_config_tables() | {
        "log_lines": _lines(rng, log_generators, "log", lambda _, message: message),
        "csv_lines": _lines(
            rng,
            csv_generators,
            "csv",
            lambda exchange, text: _random_csv_line(rng, exchange, text),
        ),
        "log_blobs": [_random_blob(rng, single_gen, index) for index in range(40)],
        "stored_messages": _random_stored_messages(rng, single_gen),
        "stored_quarantine": _random_stored_quarantine(rng, single_gen),
        "run_requests": [_random_request(rng, request_id) for request_id in range(150)],
    }


def _lines(rng, generators, extension, format_line):
    stems = [
        "plain",
        "a b+c%20",
        "é[1]{x}",
        "back\\slash",
        "plain",
        "plain",
        "a b+c%20",
    ]
    rows, line_ids = [], count(-40_000, 97)
    for exchange, generator in generators.items():
        folder = exchange.lower().removeprefix("o'")
        paths = [
            f"/landing/{folder}/day={n}/{stem}.{extension}"
            for n, stem in enumerate(stems)
        ]
        paths += [
            f"/landing/{folder}/0/old/deep.{extension}",
            f"/landing/{folder}/0/{extension}.tmp",
        ]
        for path in paths:
            landed_at = rng.choice(_LANDING_TIMES)
            line_count = rng.choice([1, 45, 90])
            lines = [
                format_line(exchange, generator.any_line()) for _ in range(line_count)
            ]
            first_file_lines = [row[4] for row in rows if row[2] == paths[0]]
            if first_file_lines and rng.random() < 0.6:
                lines = rng.choice(
                    [
                        first_file_lines,
                        first_file_lines[:-1] or lines,
                        first_file_lines + lines,
                    ]
                )
            rows += [
                (next(line_ids), exchange, path, landed_at, line) for line in lines
            ]
    rng.shuffle(rows)
    return rows


def _random_csv_line(rng, exchange, message):
    quoted = '"' + message.replace('"', '\\"')
    leading_cells = rng.choices(
        ["x", "", '"a, b"', '"\\"8=FIX"', 'in"side', " 8=FIX"], k=11
    )
    leading_cells = leading_cells[:2] if exchange == "VELDRA_DC" else leading_cells
    suffixes = [[quoted + '"'], [quoted + '"', "ok", "8=FIX"], [quoted], [message]]
    row = ",".join(leading_cells + rng.choice(suffixes))
    return rng.choices([row, "", " \t", "time,message", "#" + row], [30, 1, 1, 1, 1])[0]


def _random_blob(rng, generator, index):
    encoding = rng.choice(["utf-8", "latin-1"])
    lines = [
        build_message("FIX.4.4", [("35", "0"), ("58", "déjà")], encoding).encode(
            encoding
        )
    ]
    lines += [
        generator.any_line().encode(),
        b"",
        b"\xe2\x82",
        b"\xf0\x9f x\xff\xfe",
        b"\x85",
    ]
    line_end = rng.choice([b"\n", b"\r\n", b"\r"])
    content = line_end.join(rng.choices(lines, k=index % 5)) + rng.choice(
        [b"", line_end]
    )
    bom = rng.choice([b"", b"\xef\xbb\xbf"])
    return (
        f"/archive/{index}.log",
        rng.choice(["LATIN", "VELDRA", "CUT"]),
        bom + content,
    )


def _random_record_key(rng):
    exchange = rng.choice(["VELDRA", "VELDRA", "O'Dual", "LATIN", "STRAY"])
    return exchange, rng.choice(["a.log", "b +%.log"]), rng.randrange(-1, 120)


def _random_load_time(rng):
    return datetime(2025, 3, 9, 2, 30) + timedelta(days=rng.randrange(5))


def _random_stored_messages(rng, generator):
    payloads = [_random_stored_json(rng, generator) for _ in range(900)]
    edges = [(f"long{n}", f"long{n + 1}") for n in range(70)]
    edges += [
        ("self", "self"),
        ("ring1", "ring2"),
        ("ring2", "ring1"),
        ("tail", "ring1"),
    ]
    payloads += [
        json.dumps(
            {
                "MsgType": "G",
                "SenderCompID": "A",
                "ClOrdID": child,
                "OrigClOrdID": parent,
            }
        )
        for child, parent in edges
    ]
    keys = [_random_record_key(rng) for _ in payloads]
    keys[900:] = [("VELDRA", "chain.log", n) for n in range(1, len(edges) + 1)]
    rows = [
        (*key, payload, _random_load_time(rng)) for key, payload in zip(keys, payloads)
    ]
    return rows + rng.sample(rows[:900], 60)


def _random_stored_json(rng, generator):
    def fuzz_fields(fields):
        retained = {name: value for name, value in fields.items() if rng.random() < 0.9}
        bad_values = [7, None, True, {"inner": "1"}, ["1", ["2"]], [], "x"]
        return {
            n: rng.choice(bad_values) if rng.random() < 0.03 else v
            for n, v in retained.items()
        }

    def make_group(make_entry):
        return [fuzz_fields(make_entry()) for _ in range(rng.randrange(4))]

    def make_party():
        sub_ids = make_group(lambda: {"PartySubID": rng.choice("stu")})
        return {
            "PartyID": rng.choice("PQ"),
            "PartyRole": make_value("INT"),
            "NoPartySubIDs": sub_ids,
        }

    def make_quote():
        return {
            "MDEntryType": make_value("OrdStatus"),
            "MDEntryPx": make_value("PRICE"),
        }

    make_value = generator.value
    quantity_field = rng.choice(["LastQty", "LastShares"])
    fields = {
        "MsgType": rng.choice("888WWDGF"),
        **{
            n: make_value(n)
            for n in "SenderCompID OrderID OrdStatus Symbol Side Account".split()
        },
        **{n: f"C{rng.randrange(25)}" for n in ("ClOrdID", "OrigClOrdID", "ExecID")},
        **{n: make_value("QTY") for n in ("OrderQty", "CumQty", quantity_field)},
        **{n: make_value("PRICE") for n in ("Price", "LastPx", "AvgPx")},
        **{
            n: make_value(n, "UTCTIMESTAMP")
            for n in ("TransactTime", "SendingTime", "OrigSendingTime")
        },
        "MsgSeqNum": make_value("INT"),
        "NoAllocs": make_group(lambda: {"AllocAccount": make_value("STRING")}),
        "NoMDEntries": make_group(make_quote),
        "NoPartyIDs": make_group(make_party),
        "NoSides": make_group(lambda: {"NoPartyIDs": make_group(make_party)}),
    }
    text = json.dumps(fuzz_fields(fields), ensure_ascii=rng.random() < 0.5)
    variants = [
        text,
        text[:-9],
        text + "}",
        text[:-1] + ', "a": {"b": "1", "b": "1"}}',
        "[]",
        "",
    ]
    variants.append(text.replace('"D"', '"\\u0044"').replace('"8"', '"\\u0038"'))
    return rng.choices(variants, [40, 1, 1, 1, 1, 1, 3])[0]


def _random_stored_quarantine(rng, generator):
    rows = []
    for _ in range(400):
        message = None if rng.random() < 0.05 else generator.any_line()
        cause = rng.choice([None, "other", "truncated"])
        rows.append((*_random_record_key(rng), message, _random_load_time(rng), cause))
    return rows + rows[:20]


def _random_request(rng, request_id):
    paths = [
        None,
        " ",
        "/dict/alpha.xml ",
        "/dict/application.xml",
        "/dict/root.xml",
        "/DICT",
    ]
    patterns = [
        None,
        "",
        "*",
        "/landing/*/*/*",
        " /landing/veldra/day=?/plain.log",
        "/*/*/*/*.csv",
    ]
    patterns += ["/landing/veldra/*/é[1]{x}.log", "/landing/dual/0/old/deep.log"]
    patterns += ["/landing/**/*/*+c%*"]
    choices = [
        [None, " ", " veldra\t", "Straße"],
        [None, "4.0", "4.4", "5.0SP2", " 4.4"],
        [None, "single", "dual", "dual", "Dual"],
        paths,
        paths,
        [None, "text", "csv", "CSV"],
        patterns,
        [None, "_c2"],
        [None, "a.b", "a.b", ""],
        [None, "a.c", "a.c", "\n"],
    ]
    valid_values = (
        " veldra",
        None,
        None,
        paths[2],
        None,
        None,
        patterns[3],
        None,
        "a.b",
        " c.d.e",
    )
    return (
        request_id,
        datetime(2025, 3, 1),
        *(map(rng.choice, choices) if request_id % 50 else valid_values),
    )
