"""Classify every paragraph of a corpus and confirm the predictions against licence templates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from intentloop.llm.arrays import (
    from_utf8_buffers,
    byte_lengths,
    counts_to_offsets,
    offsets_to_row_indices,
    slice_by_size,
    to_utf8_buffers,
)
from intentloop.llm.corpus import sample_texts, repartition_texts
from intentloop.llm.licences import notices
from intentloop.llm.licences.classifier import (
    ParagraphClassifier,
    fit_classifier,
    augment_with_prose,
    build_training_examples,
)
from intentloop.llm.words import tokenize_alphanumeric, ngram_hashes

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7

# Minimum number of bigrams for a paragraph to count as an excerpt of a longer template.
_EXCERPT_PAIRS = 15

# A line at least this long that ends mid-sentence is hard-wrapped, so its paragraph continues.
_WRAPPED_BYTES = 50
_SENTENCE_ENDS = list(b".!?:")

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "family": pa.string(),
            "probability": pa.float64(),
            "similarity": pa.float64(),
            "confirmed": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class LicenceScanner:
    """Detects licence notices using a paragraph classifier and each family's template bigrams."""

    classifier: ParagraphClassifier
    templates: dict[str, list[set[int]]]

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, one finding per paragraph predicted to be a licence notice."""
        paragraphs, offsets = split_paragraphs(texts)
        batches = (paragraphs[rows] for rows in slice_by_size(byte_lengths(paragraphs)))
        probabilities = [
            self.classifier.probabilities(batch)[:, 1:] for batch in batches
        ]
        probabilities = (
            np.concatenate(probabilities) if probabilities else np.zeros((0, 1))
        )
        candidates = np.flatnonzero(probabilities.max(axis=1) >= MIN_PROBABILITY)
        text_indices = offsets_to_row_indices(offsets)
        char_offsets = counts_to_offsets(pc.utf8_length(paragraphs).to_numpy())
        results = [[] for _ in range(len(texts))]
        for i, bigrams in zip(
            candidates, _extract_bigrams(paragraphs.take(candidates))
        ):
            family = self.classifier.families[1 + probabilities[i].argmax()]
            similarity = _template_similarity(bigrams, self.templates[family])
            span = char_offsets[i : i + 2] - char_offsets[offsets[text_indices[i]]]
            scores = round(float(probabilities[i].max()), 4), round(similarity, 4)
            results[text_indices[i]].append(
                (*span, family, *scores, similarity >= MIN_SIMILARITY)
            )
        return pa.array(results, _FINDINGS_TYPE)


def fit_licence_scanner(
    docs: DataFrame,
    templates: dict[str, list[str]] | None = None,
    max_documents: int = 200,
    max_bytes: int = 1 << 19,
) -> LicenceScanner:
    """Train a scanner with `templates` as positive examples and corpus paragraphs as negatives.

    The negatives come from a seeded sample of at most `max_documents` texts and `max_bytes`,
    excluding paragraphs that resemble a template. The corpus may be empty.
    """
    templates = templates or notices.templates()
    bigrams_by_family = {
        family: _extract_bigrams(pa.array(texts)) for family, texts in templates.items()
    }
    all_templates = [
        template for family in bigrams_by_family.values() for template in family
    ]
    known_bigrams = set().union(*all_templates)
    sample = sample_texts(docs, max_documents, max_bytes).toArrow().sort_by("doc_id")
    paragraphs, _ = split_paragraphs(sample["text"].combine_chunks())
    prose = [
        text
        for text, bigrams in zip(paragraphs.to_pylist(), _extract_bigrams(paragraphs))
        if known_bigrams.isdisjoint(bigrams)
        or _template_similarity(bigrams, all_templates) < MIN_SIMILARITY
    ]
    examples = augment_with_prose(
        build_training_examples(templates, notices.build_hard_negatives() + prose),
        prose,
    )
    vocabulary_texts = [
        text for texts in templates.values() for text in texts
    ] + notices.build_hard_negatives()
    return LicenceScanner(fit_classifier(examples, vocabulary_texts), bigrams_by_family)


def licence_findings(text: Column, scanner: LicenceScanner) -> Column:
    """Return each notice's code point span, family, probability, similarity and confirmed flag."""

    def scan(texts: pa.Array) -> pa.Array:
        batches = (texts[rows] for rows in slice_by_size(byte_lengths(texts)))
        return pa.concat_arrays([scanner.findings(batch) for batch in batches])

    return F.arrow_udf(scan, from_arrow_type(_FINDINGS_TYPE))(text.cast("string"))


def scan_licences(docs: DataFrame, scanner: LicenceScanner) -> DataFrame:
    """Return each row's `doc_id`, `licence`, sorted confirmed `families` and all `findings`.

    `licence` joins the families with " AND ". It is "unknown" if none is confirmed, as for a null
    or empty text. Every paragraph is scanned regardless of text length, and ids may be null or
    duplicated.
    """
    findings = licence_findings(F.col("text"), scanner).alias("findings")
    families = F.expr(
        "array_sort(array_distinct(filter(findings, f -> f.confirmed).family))"
    )
    licence = F.coalesce(
        F.nullif(F.array_join(families, " AND "), F.lit("")), F.lit(notices.UNKNOWN)
    )
    scanned = repartition_texts(docs).select("doc_id", findings)
    return scanned.select(
        "doc_id", licence.alias("licence"), families.alias("families"), "findings"
    )


def split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the paragraphs of all texts, including line endings, and the offsets for each text."""
    data, offsets = to_utf8_buffers(texts)
    line_offsets = np.union1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
    lengths = np.diff(line_offsets)
    line_breaks = line_offsets[1:-1]
    last_bytes = data[
        np.maximum(line_breaks - 2 - (data[line_breaks - 2] == ord("\r")), 0)
    ]
    is_wrapped = (
        (lengths[:-1] >= _WRAPPED_BYTES)
        & ~np.isin(last_bytes, _SENTENCE_ENDS)
        & (lengths[1:] > 4)
    )
    boundaries = np.union1d(line_breaks[~is_wrapped], offsets)
    return from_utf8_buffers(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


def _extract_bigrams(texts: pa.Array) -> list[set[int]]:
    words = tokenize_alphanumeric(texts)
    bigrams = ngram_hashes(words.hashes, 2).tolist()
    offsets = words.offsets.tolist()
    return [
        set(bigrams[start : max(stop - 1, start)])
        for start, stop in zip(offsets, offsets[1:])
    ]


def _template_similarity(bigrams: set[int], templates: list[set[int]]) -> float:
    """Return the highest bigram overlap coefficient between a paragraph and any template.

    The paragraph counts as at least `_EXCERPT_PAIRS` bigrams, so very short excerpts score lower.
    """
    excerpt_size = max(len(bigrams), _EXCERPT_PAIRS)
    return max(
        len(bigrams & template) / min(len(template) or 1, excerpt_size)
        for template in templates
    )
