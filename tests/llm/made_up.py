"""Synthetic document and embedding DataFrames, with extra columns to expose name collisions."""

from random import Random

from pyspark.sql.functions import lit

from fixlake.runtime.bounds import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row size count copies keep kept lines key draw weight threshold target score rank ids
    spans owner dimension asks digest filter node component_id n_tokens text_hash centre star
    perplexity shard with.dot""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "one",
    "  two  Words ",
    "it's <s> </s> <unk> <0x41> <|endoftext|> I'LL",
    "1234567890 3.14\r\n);\r\n",
    "ÉCOLE école İstanbul straße\u00a0x\u2003y\x85z\x1c\x1f",
    "▁marked▁▁ ▁ spaces▁",
    "日本語のテキスト、空白なし。😀👩\u200d👩\u200d👧 𐍈\ufffd\ufeff\x00\x01",
]


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) rows with optional lang and source."""
    return _with_conflicting_columns(
        create_local_df(
            spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
        )
    )


def embeddings(spark, rows):
    """Create an embeddings DataFrame from (vec_id, embedding) rows with an optional label."""
    return _with_conflicting_columns(
        create_local_df(spark, [(*row, 0)[:3] for row in rows], EMBEDDINGS_SCHEMA)
    )


def make_edge_case_rows(*extra_texts):
    """Return edge-case and extra texts with IDs, plus a null ID, duplicate row and duplicate ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    return [*rows, (None, "no id"), rows[5], (6, "another text")]


class TextGenerator:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""

    def __init__(self, syllables="ka lo mi ne su ta ri po", seed=0):
        self.random = Random(seed)
        parts = syllables.split()
        words = ["".join(self.random.choices(parts, k=1 + n % 3)) for n in range(400)]
        self.vocabulary = list(dict.fromkeys(words))

    def words(self, count):
        weights = [1 / rank for rank in range(1, len(self.vocabulary) + 1)]
        return self.random.choices(self.vocabulary, weights, k=count)

    def text(self, num_sentences=8):
        lengths = [self.random.randrange(6, 14) for _ in range(num_sentences)]
        return "\n".join(
            " ".join(self.words(length)).capitalize() + "." for length in lengths
        )


def find_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def _with_conflicting_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
