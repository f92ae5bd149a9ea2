"""Helpers for building small test corpora. All texts, words and labels are synthetic."""

from random import Random

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "variant key start first order words label others _found a.b".split()
)


def create_documents_df(
    spark: SparkSession, rows: list[Document], *extra_columns: str
) -> DataFrame:
    """Create a two-partition DataFrame with ``CONFLICTING_COLUMNS`` and ``extra_columns`` added."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    sentinel_columns = {
        name: F.lit("own") for name in (*CONFLICTING_COLUMNS, *extra_columns)
    }
    return spark.createDataFrame(table).repartition(2).withColumns(sentinel_columns)


def labels(spark: SparkSession, rows: list[tuple[int | None, int | None]]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, label int")


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that any ``CONFLICTING_COLUMNS`` present are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(
        row.get(name, "own") == "own" for row in rows for name in CONFLICTING_COLUMNS
    )
    return rows


def prose(random: Random, words: int, letters: str = "aeiontshr") -> str:
    """Generate sentences of random words that are unlikely to repeat across calls."""
    random_words = [
        "".join(random.choices(letters, k=random.randint(2, 8))) for _ in range(words)
    ]
    return " ".join(word + "." * (random.random() < 0.1) for word in random_words)


def junk(random: Random, words: int) -> str:
    """Generate low-quality text that is either all caps with exclamation marks or symbol-heavy."""
    text = prose(random, words)
    return random.choice([text.upper().replace(" ", "!! "), text.replace(" ", "### ")])


def make_edge_case_rows(text: str) -> list[Document]:
    """Build rows from ``text`` that cover nulls, blank text, duplicate rows and a duplicate id."""
    blank_rows = [(901, None), (902, ""), (903, " \t\n"), (None, None)]
    return [
        *blank_rows,
        (None, text),
        (904, text),
        (904, text),
        (905, text),
        (905, f"É {text} end"),
    ]


def sort_distinct_documents(rows: list[Document]) -> list[Document]:
    """Return the distinct documents in the operators' sort order: by id, then text hash."""

    def sort_key(row: Document) -> tuple:
        digest = xxhash.xxh64_digest((row[1] or "").encode(), 42)
        return row[0] is not None, row[0] or 0, int.from_bytes(digest, signed=True)

    return sorted(set(rows), key=sort_key)


def find_repeated_positions(sequences: list[list], window_size: int) -> list[set[int]]:
    """Find the positions in each sequence covered by a previously seen n-gram, by brute force."""
    seen, repeated_positions = set(), []
    for sequence in sequences:
        repeated_positions.append(set())
        for start in range(len(sequence) - window_size + 1):
            ngram = tuple(sequence[start : start + window_size])
            if ngram in seen:
                repeated_positions[-1].update(range(start, start + window_size))
            seen.add(ngram)
    return repeated_positions


def get_covered_positions(spans: list[dict]) -> set[int]:
    """Return the positions covered by ``spans``, which must be sorted and fully merged."""
    assert all(
        span["stop"] < next_span["start"] for span, next_span in zip(spans, spans[1:])
    )
    return {
        position for span in spans for position in range(span["start"], span["stop"])
    }
