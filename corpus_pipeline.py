"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. Its result is
written to the shared scratch folder and read again, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from larder.llm import line_rules, mixing, packing, repeats, simhash
from larder.llm.tokens import tokenizer_file
from larder.operators.staging import release, stage, staged_folders
from larder.sources import Tables


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Intermediate folders of the stages that ran before.
_earlier: list[str] = []


def frees_earlier_stages(apply: Stage) -> Stage:
    """``apply``, after removing what earlier stages staged unless ``docs`` still reads it."""
    @wraps(apply)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        read = docs.inputFiles()
        release(f for f in _earlier if not any(f.removeprefix("file:").rstrip("/") in path for path in read))
        before = set(staged_folders())
        result = apply(spark, docs, sf_dir)
        _earlier[:] = [f for f in staged_folders() if f in _earlier or f not in before]
        return result
    return run_stage


@frees_earlier_stages
def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject poor documents and remove lines that their source repeats everywhere."""
    return line_rules.clean_documents(docs)


@frees_earlier_stages
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.keep_one_of_each_group(docs)


@frees_earlier_stages
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 400 bytes or more, or of more than 50 words, that occur more than once."""
    return repeats.without_repeats(docs, words=51)


@frees_earlier_stages
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources until they have their target weights."""
    return mixing.mixed_documents(docs)


@frees_earlier_stages
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in pieces, each with its place in a sequence of at most 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file(packing.TOKENIZER), with_ids=True))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs, written = Tables(spark, sf_dir)["documents"], []
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
        release(written)
        written = staged_folders()[-1:]
    release(_earlier)
    return docs
