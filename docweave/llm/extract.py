"""Main text of web pages: blocks of the page that a recurrent labeller assigns to the article."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.llm.block_labels import BlockLabeller, train_labeller
from docweave.llm.html_blocks import page_blocks
from docweave.llm.tables import chosen_rows, corpus_table, map_batches

TRAINING_PAGES = 200  # the bound on pages that reach the trainer
ROWS = 500  # pages labelled together


def labeller_for(pages: DataFrame, key: str = "page_id", html: str = "html", limit: int = TRAINING_PAGES) -> BlockLabeller:
    """A labeller trained on at most ``limit`` pages, chosen by a hash of their key.

    Without a page that marks its article, the labeller keeps its random start.
    """
    rows = chosen_rows(pages.where(F.col(html).isNotNull()).select(key, html), key, limit)
    return train_labeller([page_blocks(r[html]) for r in rows])


def extract_text(pages: DataFrame, labeller: BlockLabeller, html: str = "html") -> DataFrame:
    """``pages`` without ``html`` and with ``text``: the article's blocks, one per line.

    A page without any article text, a null and an empty page get an empty text.
    An existing column ``text`` is replaced; all others are kept.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)  # some 10,000 weights
    kept = [c for c in pages.columns if c not in (html, "text")]

    def extract(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts, column = [], rows.column(len(kept))
        for start in range(0, len(column), ROWS):
            blocks = [page_blocks(p.as_py()) for p in column.slice(start, ROWS)]
            for page, labels in zip(blocks, shared.value.label(blocks)):
                texts.append("\n".join(b.text for b, own in zip(page, labels) if own))
        return pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(texts, pa.string())], names=[*kept, "text"])

    source = pages.select(*kept, html)
    schema = T.StructType([*pages.select(*kept).schema, T.StructField("text", T.StringType())])
    return map_batches(source, extract, schema)


def extraction_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = corpus_table(spark, sf_dir, "pages")
    texts = extract_text(pages.select("page_id", "url", "html"), labeller_for(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
