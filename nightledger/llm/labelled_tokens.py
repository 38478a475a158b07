"""Generate labelled tokens for the secret scanner's character models when no training data is available.

Non-random examples are identifiers built from corpus words and words common in source code.
Random examples are hash-derived strings over the alphabets that credentials use.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.documents import sample_for_training
from nightledger.llm.expressions import extract_matches
from nightledger.sources.scratch import materialize_with_count

SAMPLE_DOCUMENTS = 1000
SAMPLE_PHRASES = 50_000

# Words that are common in identifiers, paths and URLs.
CODE_WORDS = """
abstract access account action adapter address application array async attribute authentication backup base buffer
build button cache callback change check child class click client column command component configuration connection
content context controller count create current customer database default delete dependency description device
directory display document download element engine environment error event exception execute export factory field
file filter format function get global group handler header helper image implementation import index initialize
input instance interface internal item java job json key label layout length library list load local lookup manager
maximum message method model module name network next node number object option output package page parameter parse
password path payment policy process product project property provider proxy public python query queue read record
reference register repository request resource response result return runtime schema search security select server
service session set settings size source status storage stream string system table target template test thread
timeout token transaction type update user utils validate value version view window worker write zone
""".split()

# Credential alphabets: hex (lower and upper case), base32, base36 (lower and upper case), base62, base64 and base64url.
_LETTERS_AND_DIGITS = string.ascii_letters + string.digits
ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    _LETTERS_AND_DIGITS,
    _LETTERS_AND_DIGITS + "+/",
    _LETTERS_AND_DIGITS + "-_",
)
_RANDOM_TOKEN_LENGTH = 24


def build_labelled_tokens(
    documents: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_phrases: int = SAMPLE_PHRASES,
) -> DataFrame:
    """Return ``token`` and ``is_random`` rows, with one example of each class per sampled phrase of up to three words.

    At most ``sample_phrases`` distinct phrases are sampled from at most ``sample_documents`` documents.
    A corpus without Latin letters produces no rows.
    """
    texts = sample_for_training(
        documents.select("doc_id", "text"), "doc_id", sample_documents
    )
    phrases = texts.select(
        F.explode(extract_matches(F.lower("text"), "[a-z]+(?: [a-z]+){0,2}")).alias(
            "phrase"
        )
    )
    phrases, num_phrases = materialize_with_count(phrases.distinct())
    phrases = sample_for_training(phrases, "phrase", sample_phrases, num_phrases)
    # Sampling leaves a single partition, so repartition before the expensive token generation.
    phrases = phrases.repartition(
        documents.sparkSession.sparkContext.defaultParallelism, "phrase"
    )

    vocabulary = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    code_phrase = F.concat_ws(
        " ", *(_random_choice(vocabulary, f"word {position}") for position in range(3))
    )
    words = phrases.withColumn(
        "words", _random_choice(F.array("phrase", code_phrase), "origin")
    )
    examples = F.stack(
        F.lit(2),
        _synthetic_identifier(F.col("words")),
        F.lit(False),
        _random_string(),
        F.lit(True),
    )
    return words.select(examples.alias("token", "is_random"))


def _random_int(upper_bound: Column | int, salt: Column | str) -> Column:
    return F.pmod(F.xxhash64("phrase", F.lit(salt)), upper_bound)


def _random_choice(choices: Column, salt: str) -> Column:
    return choices[_random_int(F.size(choices), salt).cast("int")]


def _synthetic_identifier(words: Column) -> Column:
    """Format lowercase words in a common naming convention, or generate a long number, a date or a placeholder."""

    def join_words(phrase: Column, separator: str) -> Column:
        return F.translate(phrase, " ", separator)

    pascal_case = join_words(F.initcap(words), "")
    camel_case = F.concat(F.left(words, F.lit(1)), F.substr(pascal_case, F.lit(2)))
    numbered = F.concat_ws(" ", words, _random_int(2100, "number"))
    versioned = F.regexp_replace(
        words,
        F.lit("(?<=^[a-z]{1,30}) "),
        F.concat(_random_int(65, "version"), F.lit(" ")),
    )
    variants = F.array(
        *(join_words(words, separator) for separator in ("", "_", "-", "/")),
        *(join_words(F.upper(words), separator) for separator in ("", "_")),
        *(join_words(numbered, separator) for separator in ("", "_", "-", "/")),
        camel_case,
        pascal_case,
        join_words(F.initcap(words), "-"),
        join_words(F.initcap(versioned), ""),
        *(join_words(versioned, separator) for separator in ("_", "-")),
        F.repeat(
            _random_choice(
                F.array(*map(F.lit, "-_0xX"), F.left(words, F.lit(1))), "filler"
            ),
            12,
        ),
        _random_int(10**16, "digits").cast("string"),
        F.concat_ws(
            "-",
            _random_int(2100, "year"),
            _random_int(13, "month"),
            _random_int(32, "day"),
            join_words(words, "-"),
        ),
    )
    return _random_choice(variants, "spelling")


def _random_string() -> Column:
    alphabet = _random_choice(F.array(*map(F.lit, ALPHABETS)), "alphabet")
    characters = F.transform(
        F.sequence(F.lit(1), F.lit(_RANDOM_TOKEN_LENGTH)),
        lambda position: F.substr(
            alphabet,
            _random_int(F.length(alphabet), position).cast("int") + 1,
            F.lit(1),
        ),
    )
    return F.array_join(characters, "")
