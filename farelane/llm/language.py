"""Compression-based language identification: pick the language whose PPM model encodes a text in the fewest bits."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.llm.arrays import unflatten_strings, flatten_strings, sum_segments
from farelane.llm.frames import bounded_sample, pack_columns
from farelane.llm.ppm import MAX_ORDER, ContextTree, extract_byte_ngrams
from farelane.llm.tasks import map_batches, map_texts, iter_chunks, sanitized_text
from farelane.llm.words import SPACE, Words

UNDETERMINED = "und"

_LETTERS_ONLY = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language. Each tree has at most ``order`` + 1 nodes per byte of training text."""

    order: int
    trees: dict[str, ContextTree]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, with that language's posterior probability and bits per byte."""
        if not self.trees:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        bits = np.array(
            [
                sum_segments(tree.code_lengths(unique_ngrams)[indices], offsets)
                for tree in self.trees.values()
            ]
        )
        min_bits = bits.min(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return (
            np.where(
                has_letter,
                np.array(list(self.trees), object)[bits.argmin(axis=0)],
                UNDETERMINED,
            ),
            has_letter / np.exp2(min_bits - bits).sum(axis=0),
            has_letter * min_bits / np.maximum(np.diff(offsets), 1),
        )


def fit_languages(
    docs: DataFrame, order: int = 4, sample_bytes: int = 16 * 2**20
) -> LanguageModel:
    """Train a model on the full text of documents with a non-null ``lang``.

    Training samples ``sample_bytes`` of text, keyed by id and text, which bounds the size of the collected counts
    and the broadcast model. The sample is split equally among languages, so a common language can't dominate.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    labelled = docs.select(
        "doc_id", sanitized_text(), F.col("lang").cast("string")
    ).where("lang IS NOT NULL")
    sample = bounded_sample(
        labelled,
        F.struct("doc_id", "text"),
        sample_bytes,
        F.octet_length("text"),
        F.col("lang"),
    )

    def count_ngrams(batches):
        for chunk in iter_chunks(batches):
            for lang in pc.unique(chunk["lang"]):
                ngrams, _ = _extract_ngrams(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang)), order
                )
                ngrams, counts = np.unique(ngrams, return_counts=True)
                yield [pa.repeat(lang, len(ngrams)), ngrams, counts]

    partial_counts = map_batches(
        sample, count_ngrams, "lang string, gram bigint, seen bigint"
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
        .to_pandas()
    )
    trees = {
        lang: ContextTree(group.gram.to_numpy(), group.seen.to_numpy(), order)
        for lang, group in counts.groupby("lang")
    }
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability ``score`` and ``bits_per_byte`` for each row, regardless of id.

    Predictions use only the text, ignoring case, ASCII digits and ASCII punctuation. Ties go to the language that sorts
    first. If the text is null or has no letters, or the model is empty, the result is ``und`` with a score and
    bits per byte of 0. No shuffle is required.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, bits_per_byte double"
    return map_texts(docs, lambda texts: model_bc.value.predict(texts), schema)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the full rows whose predicted language is in ``languages`` (default: all languages in the model).

    A row is dropped if its language is ``und``, its score is below ``min_score``, or even the best-matching language
    needs more than ``max_bits_per_byte`` to encode it, as happens with scripts absent from the training data.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    allowed_langs = [
        lang
        for lang in (model.trees if languages is None else languages)
        if lang != UNDETERMINED
    ]

    def filter_batches(batches):
        for chunk in iter_chunks(batches):
            lang, score, bits = model_bc.value.predict(chunk["text"])
            yield [
                chunk["row"].filter(
                    np.isin(lang, allowed_langs)
                    & (score >= min_score)
                    & (bits <= max_bits_per_byte)
                )
            ]

    packed = docs.select(sanitized_text(), pack_columns(docs).alias("row"))
    return map_batches(
        packed, filter_batches, StructType([packed.schema["row"]])
    ).select("row.*")


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of the texts' lowercased words, and the offsets of each text's n-grams."""
    data, offsets = flatten_strings(pc.utf8_lower(texts))
    words = Words(unflatten_strings(_LETTERS_ONLY[data], offsets))
    offsets = words.starts[words.bounds]
    return extract_byte_ngrams(words.spaced, offsets, order), offsets
