"""Detect each file's licence from its own notice, falling back to the nearest enclosing directory's licence file.

Headers, other notices and licence files are matched against templates by cosine similarity of sparse TF-IDF vectors.
Vectors are stored as (passage, term, weight) rows, and dot products are computed by joining with the small table of
template terms. If no full passage matches a licence, sliding word windows around its keywords are matched in the same
way. Inheritance is resolved by joining each directory's ancestors with the directories that contain a licence file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from tacitrec.core.frames import small_table
from tacitrec.core.scratch import stage_table
from tacitrec.llm.license_notices import NOTICE_TEMPLATES, ALL_RIGHTS_RESERVED
from tacitrec.llm.lookups import LookupTable

# Only passages containing one of these keyword stems are scored. Every template must contain at least one.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "redistribut",
    "cc0 1.0",
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][^/]*|\.(?:md|rst|txt|lesser))?$"
)
_HEADER_PATTERN = r"\A(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:#|//|--|;|%).*+))++"
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\d\n]*+\n", r"\.\s", "\n")
_TERM_PATTERN = r"\d++(?:\.\d++)*+|\p{L}[\p{L}\d]*+"
_IS_NUMBER_SQL = "term RLIKE '^[0-9]'"
# Maximum difference in word count between a window and a template.
_WINDOW_LENGTH_TOLERANCE = 2


def scan_licenses(
    files: DataFrame,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
    notices: Mapping[str, Sequence[str]] = NOTICE_TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return each row's id, path, ``license``, ``similarity``, ``origin`` and ``license_path`` (the matched file).

    ``origin`` is ``own``, ``inherited``, or null if no licence is found. The full text is searched for notices. A file
    with null or empty text has no notice of its own, and one with a null path inherits no licence. Licence files that
    match no template are ignored. Ties are broken by licence name, then path. Duplicate rows are preserved, empty input
    produces an empty result, and no other columns are read.

    A notice embedded in a longer sentence also matches if it contains all of the template's numbers and most of its
    terms. Such matches are used only when no full line, sentence, paragraph, header or licence file matches a licence.

    Args:
        notices: template texts keyed by licence. Each licence's SPDX tag is added as an extra template.
        min_similarity: minimum cosine similarity for a match, and minimum template term coverage for embedded notices.
    """
    path = regexp_replace(
        regexp_replace(path_column, r"[/\\]+", "/"), r"^(?:\.?/)+", ""
    )
    file_passages = files.select(
        col(id_column).alias("id"),
        col(path_column).alias("path"),
        regexp_extract(path, r"(?s)^(?:.*/)?", 0).alias("directory"),
        path.rlike(_LICENSE_FILE_PATTERN).alias("is_license_file"),
        _extract_passages(col(text_column), path.rlike(_LICENSE_FILE_PATTERN)).alias(
            "passages"
        ),
    )
    file_passages = stage_table(
        file_passages.withColumn("notice", unhex(md5(to_json("passages")))), "passages"
    ).table
    matches = _find_best_matches(
        file_passages.filter("size(passages) > 0"), notices, min_similarity
    )
    file_licenses = LookupTable.of(matches, "license-matches").onto(
        file_passages.drop("passages"), "notice", "left"
    )
    resolved = _resolve_inherited_licenses(file_licenses).onto(
        file_licenses, "directory", "left"
    )
    return resolved.select(
        col("id").alias(id_column),
        col("path").alias(path_column),
        expr("coalesce(license, above_license) AS license"),
        expr("coalesce(similarity, above_similarity) AS similarity"),
        expr(
            "CASE WHEN license IS NOT NULL THEN 'own' WHEN above_path IS NOT NULL THEN 'inherited' END AS origin"
        ),
        expr("if(license IS NULL, above_path, path) AS license_path"),
    )


def _has_license_keyword(lowered: Column) -> Column:
    return greatest(*(lowered.contains(keyword) for keyword in LICENSE_KEYWORDS))


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract passages containing a licence keyword: lines, sentences, paragraphs, the header or a full licence file."""

    def extract_candidates(lowered: Column) -> Column:
        main_passage = when(is_license_file, lowered).otherwise(
            regexp_extract(lowered, _HEADER_PATTERN, 0)
        )
        passages = concat(
            array(main_passage),
            *(split(lowered, delimiter) for delimiter in _PASSAGE_DELIMITERS),
        )
        return when(
            _has_license_keyword(lowered),
            array_distinct(F.filter(passages, _has_license_keyword)),
        )

    return transform(array(lower(text)), extract_candidates)[0]


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    terms = passages.select(
        *keys,
        explode(regexp_extract_all("passage", lit(_TERM_PATTERN), 0)).alias("term"),
    )
    return terms.groupBy(*keys, "term").agg(
        expr("count(*) AS uses"), expr("1 + ln(count(*)) AS frequency")
    )


def _build_template_vectors(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> tuple[LookupTable, LookupTable]:
    """Return each term's ``idf`` across licences, and the L2-normalized template vectors with their term counts."""
    rows = [
        {"license": name, "template": index, "passage": text.lower()}
        for name, texts in notices.items()
        for index, text in enumerate([*texts, f"SPDX-License-Identifier: {name}"])
    ]
    if invalid := [
        row["license"]
        for row in rows
        if not any(keyword in row["passage"] for keyword in LICENSE_KEYWORDS)
    ]:
        raise ValueError(f"templates of {invalid} hold none of {LICENSE_KEYWORDS}")
    templates = small_table(
        spark, rows, "license string, template int, passage string"
    ).coalesce(1)
    terms = _term_frequencies(templates, "license", "template")
    idf = terms.groupBy("term").agg(
        log(1 + len(notices) / size(collect_set("license"))).alias("idf")
    )
    idf = LookupTable.of(idf, "term-rarity", highest="max(idf)")
    weighted = idf.onto(terms, "term").withColumn("weight", expr("frequency * idf"))
    template_window = "OVER (PARTITION BY license, template)"
    vectors = weighted.selectExpr(
        "term",
        "license",
        "template",
        f"weight / sqrt(sum(weight * weight) {template_window}) AS unit",
        f"int(sum(uses) {template_window}) AS n_words",
        f"count(*) {template_window} AS n_terms",
        f"count_if({_IS_NUMBER_SQL}) {template_window} AS n_numbers",
    )
    return idf, LookupTable.of(vectors, "template-vectors")


def _find_best_matches(
    file_passages: DataFrame,
    notices: Mapping[str, Sequence[str]],
    min_similarity: float,
) -> DataFrame:
    """Return the best ``license`` and ``similarity`` per ``notice``. Passages are deduplicated before scoring."""
    idf, templates = _build_template_vectors(file_passages.sparkSession, notices)
    passages = file_passages.selectExpr(
        "notice", "explode(passages) AS passage"
    ).withColumn("key", unhex(md5("passage")))

    def join_to_notices(
        scores: DataFrame, notice_passages: DataFrame, is_window: bool
    ) -> DataFrame:
        max_scores = LookupTable.of(
            scores.groupBy("key", "license").agg(
                F.max("similarity").alias("similarity")
            ),
            "cosines",
        )
        joined = max_scores.onto(
            notice_passages.select("notice", "key").distinct(), "key"
        )
        return joined.select(
            "notice", "license", "similarity", lit(is_window).alias("is_run")
        )

    def select_best(matches: DataFrame) -> DataFrame:
        sort_key = struct(
            col("license") == ALL_RIGHTS_RESERVED,
            "is_run",
            -col("similarity"),
            "license",
            "similarity",
        )
        best_matches = matches.groupBy("notice").agg(F.min(sort_key).alias("best"))
        return best_matches.select(
            "notice", "best.license", "best.similarity", "best.is_run"
        )

    scores = _compute_cosine_similarities(
        passages.select("key", "passage").distinct(), idf, templates, min_similarity
    )
    passage_matches = LookupTable.of(
        select_best(join_to_notices(scores, passages, False)), "passage-matches"
    )
    unresolved = passage_matches.onto(passages, "notice", "left").filter(
        coalesce("license", lit(ALL_RIGHTS_RESERVED)) == ALL_RIGHTS_RESERVED
    )
    unresolved = stage_table(
        unresolved.select("notice", "key", "passage").distinct(), "unsettled-passages"
    ).table
    windows = _extract_word_windows(
        unresolved.select("key", "passage").distinct(), templates, min_similarity
    )
    scores = _compute_cosine_similarities(
        windows, idf, templates, min_similarity
    ).filter("has_wording")
    window_matches = join_to_notices(
        scores.withColumn("key", col("key.key")), unresolved, True
    )
    return select_best(passage_matches.table.unionByName(window_matches)).drop("is_run")


def _covers_template_terms(min_coverage: float) -> Column:
    """Build an aggregate checking that shared terms cover enough of a template's terms and all of its numbers.

    Cosine similarity alone is not enough: a short window can score highly on a single rare term, as in "sold a license
    to MIT", or without the version number that distinguishes licences in the same family.
    """
    return expr(
        f"count(*) / max(n_terms) >= {min_coverage!r}D AND count_if({_IS_NUMBER_SQL}) = max(n_numbers)"
    )


def _extract_word_windows(
    passages: DataFrame, templates: LookupTable, min_similarity: float
) -> DataFrame:
    """Extract sliding word windows that contain a keyword and are close in length to a template the passage covers.

    Windows are returned as passages. Each ``key`` is a struct whose first field is the source passage's ``key``.
    """
    tokenized = passages.select(
        "key", regexp_extract_all("passage", lit(_TERM_PATTERN), 0).alias("words")
    )
    shared_terms = templates.onto(
        tokenized.selectExpr("key", "explode(array_distinct(words)) AS term"), "term"
    )
    coverage = shared_terms.groupBy("key", "license", "template", "n_words").agg(
        _covers_template_terms(min_similarity).alias("held")
    )
    width_expr = f"explode(sequence(greatest(n_words - {_WINDOW_LENGTH_TOLERANCE}, 1), n_words + {_WINDOW_LENGTH_TOLERANCE})) AS width"
    widths = coverage.filter("held").selectExpr("key", width_expr).distinct()
    words, width = col("words"), col("width")

    def get_window(start: Column, length: Column | int) -> Column:
        return array_join(F.slice(words, start, length), " ")

    # Keywords span at most two words.
    keyword_positions = F.filter(
        transform(words, lambda _, index: index + 1),
        lambda start: _has_license_keyword(get_window(start, 2)),
    )
    starts = flatten(
        transform(
            keyword_positions,
            lambda pos: sequence(greatest(pos - width + 1, lit(1)), pos),
        )
    )
    windows = F.filter(
        array_distinct(
            transform(array_distinct(starts), lambda start: get_window(start, width))
        ),
        _has_license_keyword,
    )
    exploded = tokenized.join(widths, "key").select(
        "key", "width", posexplode(windows).alias("place", "passage")
    )
    return exploded.select(struct("key", "width", "place").alias("key"), "passage")


def _compute_cosine_similarities(
    passages: DataFrame, idf: LookupTable, templates: LookupTable, min_similarity: float
) -> DataFrame:
    """Return ``similarity`` and ``has_wording`` for each matching pair of passage ``key`` and template."""
    passages = passages.repartition("key")
    # Out-of-vocabulary terms get the maximum IDF; they increase a passage's norm but do not affect dot products.
    weight = col("frequency") * coalesce("idf", lit(idf.measures["highest"]))
    terms = idf.onto(_term_frequencies(passages, "key"), "term", "left").withColumn(
        "weight", weight
    )
    vectors = terms.groupBy("key").agg(
        expr("sqrt(sum(weight * weight)) AS length"),
        expr(
            "sqrt(sum(weight * weight) FILTER (WHERE idf IS NOT NULL)) AS known_length"
        ),
        expr(
            "collect_list(struct(term, weight)) FILTER (WHERE idf IS NOT NULL) AS known"
        ),
    )
    candidates = stage_table(
        vectors.filter(col("known_length") >= col("length") * (min_similarity - 1e-9)),
        "vectors",
    )
    shared_terms = templates.onto(
        candidates.table.selectExpr("key", "length", "inline(known)"), "term"
    )
    scores = shared_terms.groupBy("key", "license", "template").agg(
        expr("round(sum(weight * unit / length), 9) AS similarity"),
        _covers_template_terms(min_similarity).alias("has_wording"),
    )
    return scores.filter(col("similarity") >= min_similarity)


def _resolve_inherited_licenses(file_licenses: DataFrame) -> LookupTable:
    """Map each ``directory`` to the nearest recognised licence file in it or an ancestor, and that file's licence."""
    sort_key = struct(
        col("license") == ALL_RIGHTS_RESERVED,
        -col("similarity"),
        "license",
        "similarity",
        "path",
    )
    by_directory = file_licenses.filter(
        "is_license_file AND license IS NOT NULL"
    ).groupBy(col("directory").alias("ancestor"))
    license_files = by_directory.agg(F.min(sort_key).alias("file"))
    license_files = license_files.select(
        "ancestor", "file.license", "file.similarity", "file.path"
    )
    directories = (
        file_licenses.select("directory").filter("directory IS NOT NULL").distinct()
    )
    ancestors = directories.selectExpr(
        "directory", "explode(sequence(0, regexp_count(directory, '/'))) AS depth"
    )
    ancestors = ancestors.selectExpr(
        "*",
        "if(depth = 0, '', substring_index(directory, '/', depth) || '/') AS ancestor",
    )
    licensed_ancestors = LookupTable.of(license_files, "license-files").onto(
        ancestors, "ancestor"
    )
    nearest_columns = [
        max_by(name, "depth").alias(f"above_{name}")
        for name in ("license", "similarity", "path")
    ]
    return LookupTable.of(
        licensed_ancestors.groupBy("directory").agg(*nearest_columns),
        "inherited-licenses",
    )
