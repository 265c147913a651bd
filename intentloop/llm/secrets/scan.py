"""Report and mask secrets in full texts without shuffling the texts.

Rows are scored independently, so ids may be null or duplicated. A null or empty text has no
candidates, and a null or missing path contributes no signal to the score.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intentloop.llm.secrets.candidates import CANDIDATE_PATTERN, CONTEXT_CHARS, sql_let
from intentloop.llm.secrets.forest import Forest

MIN_SCORE = 0.5
MASK = "[REDACTED]"


def score_candidates(
    docs: DataFrame, forest: Forest, path_col: str = "source"
) -> DataFrame:
    """Return one row per candidate for review: `doc_id`, `start`, `length`, `score` and its finding.

    Positions are zero-based code point offsets. Once labelled with `is_secret`, the rows can be
    used to retrain the forest. Rows with the same id, path and text are deduplicated.
    """
    candidates_sql = _transform_candidates_sql(
        docs,
        path_col,
        "struct(found.value AS value, found.before AS before, found.after AS after, "
        f"found.path AS path, {forest.score('found')} AS score, "
        "length(found.value) AS length, length(gaps[i]) AS gap, i AS number)",
        "results",
    )
    version_hash = F.expr(f"xxhash64(text, {_path_sql(docs, path_col)})").alias(
        "version"
    )
    scored = docs.select(
        "doc_id", version_hash, F.expr(candidates_sql).alias("candidates")
    )
    scored = scored.select("doc_id", "version", F.inline_outer("candidates")).dropna(
        subset="number"
    )
    scored = scored.repartition("doc_id", "version").distinct()
    doc_window = Window.partitionBy("doc_id", "version").orderBy("number")
    start = F.sum(F.col("gap") + F.col("length")).over(doc_window) - F.col("length")
    finding_cols = "value", "before", "after", "path"
    return scored.select(
        "doc_id", start.alias("start"), "length", "score", *finding_cols
    )


def find_secrets(
    docs: DataFrame,
    forest: Forest,
    path_col: str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return candidates scoring at least `min_score`, replacing the value with a SHA-256 `digest`."""
    confirmed = score_candidates(docs, forest, path_col).filter(
        F.col("score") >= min_score
    )
    digest = F.sha2("value", 256).alias("digest")
    return confirmed.select("doc_id", "start", "length", "score", digest)


def mask_secrets(
    docs: DataFrame,
    forest: Forest,
    path_col: str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace every confirmed secret in `text` with `MASK`, preserving all rows and columns."""
    segment_sql = (
        f"gaps[i] || if({forest.score('found')} >= {min_score}D, '{MASK}', found.value)"
    )
    masked_sql = _transform_candidates_sql(
        docs, path_col, segment_sql, "array_join(results, '') || gaps[size(hits)]"
    )
    return docs.withColumn("text", F.coalesce(F.expr(masked_sql), "text"))


def _transform_candidates_sql(
    docs: DataFrame, path_col: str, element_sql: str, output_sql: str
) -> str:
    """Build SQL that evaluates to `output_sql`, or null if a text has no candidates.

    The text is split into regex matches (`hits`) and the `gaps` around them. `element_sql` computes
    each element of `results` from `found`, the finding for the match at index `i`.
    """
    left_context = [
        f"right({part}, {CONTEXT_CHARS})" for part in ("get(hits, i - 1)", "gaps[i]")
    ]
    finding_sql = (
        f"struct(hit AS value, right(concat_ws('', {', '.join(left_context)}), {CONTEXT_CHARS}) AS before, "
        f"left(gaps[i + 1], {CONTEXT_CHARS}) AS after, {_path_sql(docs, path_col)} AS path)"
    )
    results_sql = (
        f"transform(hits, (hit, i) -> {sql_let('found', finding_sql, element_sql)})"
    )
    body_sql = sql_let(
        "gaps",
        f"split(text, {CANDIDATE_PATTERN})",
        sql_let("results", results_sql, output_sql),
    )
    hits_sql = f"regexp_extract_all(text, {CANDIDATE_PATTERN}, 0)"
    return sql_let("hits", hits_sql, f"if(size(hits) > 0, {body_sql}, NULL)")


def _path_sql(docs: DataFrame, path_col: str) -> str:
    return f"string(`{path_col}`)" if path_col in docs.columns else "string(NULL)"
