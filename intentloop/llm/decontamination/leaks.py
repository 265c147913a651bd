"""Detect benchmark contamination across a corpus without shuffling document text."""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from intentloop.llm.arrays import byte_lengths, release_memory, slice_by_size
from intentloop.llm.corpus import sample_texts, text_digest, repartition_texts
from intentloop.llm.decontamination.evidence import (
    MIN_ITEM_WORDS,
    min_match_length,
    evaluate_evidence,
)
from intentloop.llm.decontamination.latent import (
    LatentIndex,
    build_index,
    build_passage_matrix,
)
from intentloop.llm.decontamination.passages import (
    HALF_PASSAGE_WORDS,
    Passages,
    extract_normalised_words,
    compute_idf,
)
from intentloop.llm.decontamination.verbatim import RunIndex
from intentloop.llm.words import TokenizedTexts
from intentloop.operators.joins import join_summary, skew_join
from intentloop.scratch import materialize, create_scratch_dir

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "kind": pa.string(),
            "cosine": pa.float64(),
            "lcs_share": pa.float64(),
            "has_answer": pa.bool_(),
            "near_word": pa.int32(),
        }
    )
)


def find_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Return one row per document and leaked item. See `LeakSearch` for fields and settings.

    Matching uses only the text, so null and duplicate ids are passed through unchanged.
    """
    search = LeakSearch(docs, benchmark, **settings)
    if search.takes_one_pass:
        return search.texts.select("doc_id", F.inline(search.leaks_of_text()))
    digests = materialize(search.texts.select("doc_id", text_digest().alias("digest")))
    return skew_join(digests, search.leaks_by_digest(), ["digest"]).drop("digest")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop rows that leak a benchmark item and return the rest unchanged.

    Rows are shuffled only if a multi-pass search finds too many contaminated texts to broadcast.
    """
    search = LeakSearch(docs, benchmark, **settings)
    if search.takes_one_pass:
        return docs.where(F.size(search.leaks_of_text()) == 0)
    keyed_docs = docs.select(F.struct("*").alias("row"), text_digest().alias("digest"))
    contaminated_digests = search.leaks_by_digest().select("digest").distinct()
    return join_summary(
        keyed_docs, contaminated_digests, ["digest"], "left_anti"
    ).select("row.*")


class LeakSearch:
    """Benchmark contamination search fitted to a corpus.

    The benchmark has `item_id`, `text` and optionally `answer` columns. Each leak reports
    `item_id`, `kind` (copy, excerpt or paraphrase), the passage's `cosine`, `lcs_share`,
    `has_answer` and `near_word`, the word offset of the passage. If a text matches an item more
    than once, the match with the highest `lcs_share` is reported.

    Term statistics and the search cover every passage of every text, without truncation. The SVD is
    fitted on the benchmark and a sample capped at `fit_documents` texts and `fit_bytes`. Whole
    items and word 13-grams are also matched exactly, regardless of cosine similarity.

    The benchmark is split into blocks of about `block_bytes`, each with an index of `rank` floats
    per distinct word and per passage. A process holds at most `blocks_per_pass` blocks. A larger
    benchmark requires multiple passes over the corpus, which does not affect the result.

    Null texts, empty texts and an empty benchmark produce no leaks. An item shorter than eight
    words leaks if a text contains both the item and its answer verbatim and the two total at least
    eight words. Items with the same id, including null, are reported as one item.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        rank: int = 192,
        min_cosine: float = 0.3,
        fit_documents: int = 200,
        fit_bytes: int = 1 << 19,
        block_bytes: int = 1 << 20,
        blocks_per_pass: int = 4,
    ):
        self.context = docs.sparkSession.sparkContext
        self.texts = repartition_texts(docs)
        self.rank = rank
        self.min_cosine = min_cosine
        self.blocks_per_pass = blocks_per_pass
        self.idf = self.context.broadcast(compute_idf(self.texts))
        sample = sample_texts(docs, fit_documents, fit_bytes)
        self.background = materialize(build_passage_matrix(sample, self.idf))
        self.items = _select_items(benchmark)
        total_bytes = self.items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")))
        ).first()[0]
        self.blocks = math.ceil((total_bytes or 0) / block_bytes)
        self.takes_one_pass = self.blocks <= blocks_per_pass

    def leaks_of_text(self) -> Column:
        """Return an array column of the leaks in `text`. The benchmark must fit in one pass."""
        if not self.takes_one_pass:
            raise ValueError(
                "the benchmark is too large for one pass; use leaks_by_digest"
            )
        return self._searching(self._shipped(0))

    def leaks_by_digest(self) -> DataFrame:
        """Return each distinct text's leaks, keyed by `digest`, for a benchmark of any size."""
        spark = self.texts.sparkSession
        scratch_dir = create_scratch_dir(self.texts.sparkSession)
        for first_block in range(0, max(self.blocks, 1), self.blocks_per_pass):
            blocks = self._shipped(first_block)
            leak = F.explode(self._searching(blocks)).alias("leak")
            leaks_df = self.texts.select(text_digest().alias("digest"), leak)
            leaks_df.write.parquet(f"{scratch_dir}/first_block={first_block}")
            for block in blocks:
                block.destroy()
        best_match = F.max_by("leak", F.struct("leak.lcs_share", -F.col("first_block")))
        grouped_leaks = spark.read.parquet(scratch_dir).groupBy(
            "digest", "leak.item_id"
        )
        return materialize(
            grouped_leaks.agg(best_match.alias("leak")).select("digest", "leak.*")
        )

    def _shipped(self, first_block: int) -> list[Broadcast]:
        """Broadcast each block's indexes and word hashes for the pass starting at `first_block`."""
        blocks = []
        block_id_col = F.pmod(F.xxhash64("text"), F.lit(self.blocks))
        for block_id in range(
            first_block, min(first_block + self.blocks_per_pass, self.blocks)
        ):
            table = self.items.where(block_id_col == block_id).distinct().toArrow()
            table = table.sort_by([(name, "ascending") for name in table.column_names])
            words, answers = (
                extract_normalised_words(table[name].combine_chunks())
                for name in ("text", "answer")
            )
            if len(words.hashes):
                index = build_index(words, self.background, self.idf.value, self.rank)
                items = list(
                    zip(
                        table["item_id"].to_pylist(),
                        _split_hashes_by_text(words),
                        _split_hashes_by_text(answers),
                    )
                )
                widths = np.array(
                    [min_match_length(item, answer) for _, item, answer in items]
                )
                ngram_index = RunIndex.of(words, widths, index)
                blocks.append(
                    self.context.broadcast((vars(index), items, ngram_index.by_width))
                )
        release_memory()
        return blocks

    def _searching(self, blocks: list[Broadcast]) -> Column:
        idf, min_cosine = self.idf, self.min_cosine

        def search(texts: pa.Array) -> pa.Array:
            batches = (texts[rows] for rows in slice_by_size(byte_lengths(texts)))
            return pa.concat_arrays(
                [
                    _find_batch_leaks(batch, blocks, idf.value, min_cosine)
                    for batch in batches
                ]
            )

        return F.arrow_udf(search, from_arrow_type(_LEAKS_TYPE))(
            F.col("text").cast("string")
        )


def _select_items(benchmark: DataFrame) -> DataFrame:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    return benchmark.select(
        F.col("item_id").cast("long"),
        F.col("text").cast("string"),
        answer.cast("string").alias("answer"),
    )


def _split_hashes_by_text(words: TokenizedTexts) -> list[np.ndarray]:
    return np.split(words.hashes, words.offsets[1:-1])


def _find_batch_leaks(
    texts: pa.Array, blocks: list[Broadcast], idf: np.ndarray, min_cosine: float
) -> pa.Array:
    words = extract_normalised_words(texts)
    passages = Passages.cut(words.hashes, words.offsets)
    documents = _split_hashes_by_text(words)
    leaks_by_doc = [{} for _ in documents]
    for block in blocks:
        index = LatentIndex(**block.value[0])
        items = block.value[1]
        exact_matches, evaluated_pairs = (
            RunIndex(block.value[2]).matches(words, passages),
            set(),
        )
        for passage, probe, cosine in index.candidates(
            passages, idf, min_cosine, exact_matches
        ):
            item_id, item, answer = items[index.probe_item[probe]]
            doc_idx = passages.text[passage]
            passage_start = int(passages.start[passage])
            best_lcs_share = leaks_by_doc[doc_idx].get(item_id, {}).get("lcs_share", 0)
            if best_lcs_share == 1:
                continue
            start = passage_start - index.probe_start[probe]
            margin = 2 * HALF_PASSAGE_WORDS + len(item) // 4
            stop = start + len(item) + len(answer) + margin
            region = documents[doc_idx][max(start - margin, 0) : stop]
            if len(item) < MIN_ITEM_WORDS:
                # A short item's answer can appear anywhere, so evaluate the whole text, only once.
                has_exact_match = any(
                    probe in probes for probes in exact_matches.get(passage, ())
                )
                if not has_exact_match or (doc_idx, probe) in evaluated_pairs:
                    continue
                evaluated_pairs.add((doc_idx, probe))
                region = documents[doc_idx]
            evidence = evaluate_evidence(item, answer, region, idf)
            if evidence and evidence.lcs_share > best_lcs_share:
                match_fields = {
                    "item_id": item_id,
                    "cosine": round(cosine, 3),
                    "near_word": passage_start,
                }
                leaks_by_doc[doc_idx][item_id] = evidence._asdict() | match_fields
    return pa.array([list(leaks.values()) for leaks in leaks_by_doc], _LEAKS_TYPE)
