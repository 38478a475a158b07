"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = [
    *"key row words hash size count block profile place copies copy lane order shard position secrets score".split(),
    *[
        "first",
        "repeated",
        "stratum",
        "cuts",
        "lines",
        "span",
        "piece",
        "_hot",
        "_piece",
        "a.b",
    ],
]


def documents(spark, texts, num_partitions=3):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).repartition(
        num_partitions, "doc_id"
    )


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' as `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_vocabulary(size, seed=0):
    rng = Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    words = {
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(2 * size)
    }
    return rng.sample(sorted(words), size)


def apply_random_edits(words, num_edits, vocabulary, rng):
    """Return a copy of ``words`` with up to ``num_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = rng.choices(
            vocabulary, k=rng.randint(0, 1)
        )
    return words


def ascii_lower(text):
    return text.encode().lower().decode()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not any(
        node in get_physical_plan(df)
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
