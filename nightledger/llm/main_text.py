"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

Whether a block belongs to the article depends on its neighbours: a short line between two
paragraphs does, but the same line between two menus does not. A page's blocks are therefore labelled
jointly, as a sequence. Extraction is a single pass over the pages, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.crf import CrfSequence, CrfModel, fit_crf
from nightledger.llm.documents import sample_for_training
from nightledger.llm.page_blocks import (
    Page,
    extract_block_features,
    get_transition_types,
)
from nightledger.sources.scratch import materialize_with_count

MAX_TRAINING_SEQUENCES = 2000
MAX_SEQUENCE_BLOCKS = 100

_NUM_TRANSITION_TYPES = 4


def fit_main_text(
    labelled_pages: DataFrame,
    max_sequences: int = MAX_TRAINING_SEQUENCES,
    max_blocks: int = MAX_SEQUENCE_BLOCKS,
) -> CrfModel:
    """Train a CRF on labelled ``html``; see ``build_labelled_pages``. With no data, the model finds no main text.

    Executors parse the pages and split them into sequences of at most ``max_blocks`` blocks. The
    features of at most ``max_sequences`` sequences are collected to fit the model on the driver.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for html in (html for batch in batches for html in batch["html"]):
            page = Page(html.as_py() or "")
            columns = {
                **_page_to_sequence(page)._asdict(),
                "labels": [block.element.label for block in page.blocks],
            }
            for start in range(0, len(page.blocks), max_blocks):
                yield pa.record_batch(
                    {
                        name: [values[start : start + max_blocks]]
                        for name, values in columns.items()
                    }
                )

    sequences = labelled_pages.select("html").mapInArrow(
        featurize,
        "features array<array<string>>, steps array<long>, labels array<boolean>",
    )
    sort_key = F.xxhash64(
        F.transform("features", lambda names: F.sort_array(names)), "labels"
    )
    sequences, num_sequences = materialize_with_count(
        sequences.withColumn("order", sort_key)
    )
    sample = (
        sample_for_training(sequences, "order", max_sequences, num_sequences)
        .toArrow()
        .sort_by("order")
        .to_pydict()
    )
    return fit_crf(
        list(map(CrfSequence, sample["features"], sample["steps"])),
        sample["labels"],
        _NUM_TRANSITION_TYPES,
    )


def extract_main_text(pages: DataFrame, model: CrfModel) -> DataFrame:
    """Add or replace ``text`` with the blocks of each row's full ``html`` that the model labels as main text.

    Character references are decoded, whitespace within a block is collapsed to one space, and the
    trimmed blocks are joined with newlines. Scripts, styles and form controls are always excluded. A null
    page, or one without main text, produces an empty string. Each row is processed independently.
    """

    @F.arrow_udf("string")
    def main_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_text(html.as_py() or "", model) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn("text", main_text("html"))


def _page_to_sequence(page: Page) -> CrfSequence:
    return CrfSequence(extract_block_features(page), get_transition_types(page))


def _extract_page_text(html: str, model: CrfModel) -> str:
    page = Page(html)
    return "\n".join(
        block.text
        for block, is_main_text in zip(
            page.blocks, model.decode(_page_to_sequence(page))
        )
        if is_main_text
    )
