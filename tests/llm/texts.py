"""Synthetic text generators and edge-case inputs for the corpus tests."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "ka ru sten fjo ld rik ho vin sk ol bra ne ty gur".split(),
    "south": "ma lé ión que ri za bel lo ña ci do ve su pa".split(),
    "east": "ши ко ра мен ту до ли ва не жу пол ст".split(),
}

# Column names that the operators use themselves, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "score passages spans size node component count value bucket tile words lines line_numbers "
    "window start values label group queue epoch kept found n_lines removed_spans leaks _salt _key"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "123 456",
    "\x00 \U0001f600 İß \xa0",
    "...\n\n!!!",
]


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    """Generate ``count`` random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate sentences totalling ``n_words`` words, with occasional line breaks between them."""
    parts = []
    while n_words:
        sentence_length = min(rng.randint(5, 14), n_words)
        parts += " ".join(
            words(rng, sentence_length, language)
        ).capitalize(), rng.choice([". ", ". ", ".\n"])
        n_words -= sentence_length
    return "".join(parts).strip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = words(rng, 1, "south")[0]
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Mapping | Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ids, texts and ``extra_schema`` columns, plus collision-prone columns."""
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    df = spark.createDataFrame(
        rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def by_id(result: DataFrame) -> dict[int | None, Row]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that rows with the same id are equal."""
    rows = {}
    for row in result.collect():
        assert rows.setdefault(row.doc_id, row) == row
    return rows
