"""Language identification by Bayesian fusion of text content and source metadata.

    posterior(language) ~ P(text | language) * P(declared language | language) * P(language | host)

The text likelihood is a naive Bayes model over hashed byte trigrams. The host prior is the language distribution of
the host's other texts, smoothed towards that of its domain, then its top-level domain (TLD), then the whole corpus. A
country-code TLD also counts as evidence by itself. The likelihood dominates for long texts, and metadata for short ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tacitrec.core.scratch import stage_table
from tacitrec.functions.arrow import iter_slices, to_array, matrix_to_list_array
from tacitrec.llm.lookups import LookupTable, to_keyed_rows, stage_with_row_ids, row_key
from tacitrec.llm.texts import byte_view, map_chunks, iter_text_chunks, sanitize_text

# ISO 639 code for an undetermined language.
UNDETERMINED = "und"

# Country-specific TLDs with a single dominant language.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "gov", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# The registrable domain of a hostname: two labels, or three under public suffixes such as co.uk.
_DOMAIN_PATTERN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DECLARED_LANGUAGE_PATTERN = r"""(?is)<(?:html\b[^<>]*?[\s:]lang|meta\s[^<>]*?content-language[^<>]*?content)\s*=\s*["']?([a-z]{2,3})\b"""
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^<>]*+>|&#?\w{1,8};"

_BUCKET_BITS = 16
_MAX_LANGUAGES = 256
# Fraction of each language's probability mass that is spread uniformly, so no trigram has zero probability.
_UNIFORM_SMOOTHING_WEIGHT = 0.01
# Each byte appears in three overlapping trigrams, so they carry a third of the evidence of independent ones.
_OVERLAP = 3


@dataclass(frozen=True)
class TrigramModel:
    """Log-likelihood ratios for each hashed trigram and language, relative to a uniform trigram distribution."""

    languages: Sequence[str]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, text_column: str = "text", label_column: str = "lang"
    ) -> TrigramModel:
        """Fit the model on trigram counts from all labelled rows. Only the fixed-size count table is collected."""
        labelled = documents.select(
            sanitize_text(text_column).alias("text"), col(label_column).alias("label")
        )
        labelled = labelled.filter(col("label") != UNDETERMINED)
        languages = sorted(
            row.label
            for row in labelled.select("label").distinct().take(_MAX_LANGUAGES + 1)
        )
        if len(languages) > _MAX_LANGUAGES:
            raise ValueError(f"a text model holds at most {_MAX_LANGUAGES} languages")
        shape = len(languages), 1 << _BUCKET_BITS

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(shape, np.int64)
            label_index = {language: i for i, language in enumerate(languages)}
            for batch in batches:
                for chunk in iter_text_chunks(batch["text"]):
                    for label, trigrams in zip(
                        batch["label"][chunk].to_pylist(),
                        _hash_trigrams(batch["text"][chunk]),
                    ):
                        np.add.at(counts[label_index[label]], trigrams, 1)
            cells = np.flatnonzero(counts)
            yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

        totals = (
            labelled.mapInArrow(count_trigrams, "cell bigint, count bigint")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        counts = np.zeros(shape)
        counts.flat[to_array(totals["cell"])] = to_array(totals["sum(count)"])
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_ratios = np.log(
            (1 - _UNIFORM_SMOOTHING_WEIGHT) * frequencies * shape[1]
            + _UNIFORM_SMOOTHING_WEIGHT
        )
        return cls(languages, np.ascontiguousarray(log_ratios.T, np.float32))

    def evidence(self, text: Column | str) -> Column:
        """Return a text's ``trigrams`` count and its per-language ``log_likelihoods``, relative to random bytes."""
        log_ratios = self.log_ratios

        def score_texts(texts: pa.Array) -> pa.Array:
            trigrams = _hash_trigrams(texts)
            sums = np.zeros((len(texts), log_ratios.shape[1]))
            for row, buckets in enumerate(trigrams):
                for chunk in iter_slices(len(buckets), 1 << 13):
                    sums[row] += np.einsum(
                        "ij->j", log_ratios.take(buckets[chunk], axis=0)
                    )
            counts = pa.array([len(buckets) for buckets in trigrams], pa.int64())
            return pa.StructArray.from_arrays(
                [counts, matrix_to_list_array(sums / _OVERLAP)],
                ["trigrams", "log_likelihoods"],
            )

        @arrow_udf("struct<trigrams: bigint, log_likelihoods: array<double>>")
        def text_evidence(texts: pa.Array) -> pa.Array:
            return map_chunks(score_texts, texts)

        return text_evidence(sanitize_text(text))


def _hash_trigrams(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's hash buckets for the trigrams centred on its letters. ASCII non-letters count as spaces."""
    data, offsets = byte_view(texts)
    casefold = np.array(
        [
            byte if byte > 127 else (byte | 32) * chr(byte).isalpha()
            for byte in range(256)
        ],
        np.uint32,
    )
    letters = casefold[np.insert(data, offsets, 0)]
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    buckets = codes * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    is_letter = letters[1:-1] > 0
    return [
        buckets[start:end][is_letter[start:end]]
        for start, end in pairwise(offsets + np.arange(len(offsets)))
    ]


@dataclass(frozen=True)
class FusionConfig:
    """Evidence weights and the rejection threshold for language identification.

    Attributes:
        declared_reliability: the probability that a declared language is correct.
        smoothing: the pseudo-count, in texts, given to the parent level's prior for a host, domain or TLD.
        suffix_weight: the pseudo-count, in texts, that a country-code TLD adds to its language.
        least_confidence: the minimum posterior of the top language for a text to be accepted.
    """

    declared_reliability: float = 0.9
    smoothing: float = 5.0
    suffix_weight: float = 20.0
    least_confidence: float = 0.5


def extract_language_evidence(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Extract the visible text, declared language and host of web pages as input for :func:`identify_languages`."""
    return pages.select(
        col(id_column).alias("id"),
        regexp_replace(html_column, _MARKUP_PATTERN, " ").alias("text"),
        regexp_extract(html_column, _DECLARED_LANGUAGE_PATTERN, 1).alias("declared"),
        regexp_extract(lower(url_column), _HOST_PATTERN, 1).alias("host"),
    )


def identify_languages(
    evidence: DataFrame, model: TrigramModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Predict the language of each row, returning ``id``, ``language``, ``confidence`` and ``accepted``.

    Only the ``id``, ``text``, ``declared`` and ``host`` columns are read. A text is rejected, with language ``und``, if
    it is null or has no letters, if no language fits it better than random bytes, or if its top posterior is too low.
    Ties are broken alphabetically. A declared language that is null or unknown to the model is ignored, and a null host
    falls back to the corpus prior. Duplicate rows are each counted and returned. A model with no languages rejects
    every row.
    """
    if not model.languages:
        return evidence.selectExpr(
            "id",
            f"'{UNDETERMINED}' AS language",
            "0D AS confidence",
            "false AS accepted",
        )
    languages = lit(list(model.languages))
    scored = evidence.select(
        "id",
        regexp_extract(lower("declared"), "^[a-z]+", 0).alias("declared"),
        coalesce("host", lit("")).alias("host"),
        model.evidence("text")["log_likelihoods"].alias("by_text"),
    )
    likelihood = _normalize_weights(
        expr("transform(by_text, x -> exp(x - best))")
    ).alias("likelihood")
    scored = scored.withColumn("best", array_max("by_text"))
    scored = scored.select(
        "id", "declared", "host", likelihood, expr("best > 0 AS is_legible")
    )
    scored = stage_with_row_ids(scored, "likelihoods")
    scored = scored.selectExpr(
        "*", "transform(likelihood, x -> x * int(is_legible)) AS vote"
    )
    with_host_votes = _aggregate_host_votes(scored, len(model.languages)).onto(
        scored, "host"
    )

    mismatch_prob = (1 - config.declared_reliability) / max(len(model.languages) - 1, 1)
    declared_probs = transform(
        languages,
        lambda lang: when(
            col("declared") == lang, config.declared_reliability
        ).otherwise(mismatch_prob),
    )
    joint_probs = _multiply_elementwise(
        _multiply_elementwise(col("likelihood"), declared_probs),
        _host_prior(model.languages, config),
    )
    fused = with_host_votes.withColumn("posterior", _normalize_weights(joint_probs))
    confidence = array_max("posterior")
    accepted = col("is_legible") & (confidence >= config.least_confidence)
    top_language = element_at(
        languages, array_position("posterior", confidence).cast("int")
    )
    language = when(accepted, top_language).otherwise(UNDETERMINED)
    return fused.select(
        "id",
        language.alias("language"),
        confidence.alias("confidence"),
        accepted.alias("accepted"),
    )


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _normalize_weights(weights: Column) -> Column:
    """Normalize an array of weights to sum to 1. The array is bound to a lambda argument so it is evaluated once."""

    def normalize(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            add,
            lambda total: transform(values, lambda value: value / total),
        )

    return transform(array(weights), normalize)[0]


def _aggregate_host_votes(scored: DataFrame, num_languages: int) -> LookupTable:
    """Build a lookup from ``host`` to its ``suffix`` (TLD) and vote totals at host, domain, TLD and corpus level."""

    def sum_votes(vote_column: str, level: str) -> Column:
        return array([F.sum(col(vote_column)[i]) for i in range(num_languages)]).alias(
            f"{level}_votes"
        )

    hosts = scored.groupBy("host").agg(sum_votes("vote", "host"))
    hosts = hosts.withColumns(
        {
            "domain": coalesce(regexp_substr("host", lit(_DOMAIN_PATTERN)), "host"),
            "suffix": regexp_extract("host", r"\.([^.]+)$", 1),
            "corpus": lit(0),
        }
    )
    joined = hosts = stage_table(hosts, "host-votes").table
    for level in ("domain", "suffix", "corpus"):
        joined = LookupTable.of(
            hosts.groupBy(level).agg(sum_votes("host_votes", level)), f"{level}-votes"
        ).onto(joined, level)
    return LookupTable.of(joined.drop("domain", "corpus"), "hosts")


def _host_prior(languages: Sequence[str], config: FusionConfig) -> Column:
    """Compute the host prior by hierarchical Dirichlet smoothing, from the corpus down to the host.

    Each row's own vote is excluded to avoid double counting.
    """

    def leave_one_out(level: str) -> Column:
        counts = zip_with(
            f"{level}_votes",
            "vote",
            lambda total, vote: greatest(total - vote, lit(0.0)),
        )
        has_level = lit(level == "corpus") | (col("host") != "")
        return when(has_level, counts).otherwise(lit([0.0] * len(languages)))

    tld_matches = [
        col("suffix").isin(*SUFFIXES_BY_LANGUAGE.get(language, ())).cast("int")
        for language in languages
    ]
    tld_counts = zip_with(
        leave_one_out("suffix"),
        array(tld_matches),
        lambda n, is_match: n + config.suffix_weight * is_match,
    )
    return aggregate(
        array(
            leave_one_out("corpus"),
            tld_counts,
            leave_one_out("domain"),
            leave_one_out("host"),
        ),
        lit([1 / len(languages)] * len(languages)).cast("array<double>"),
        lambda prior, counts: _normalize_weights(
            zip_with(counts, prior, lambda n, p: n + config.smoothing * p)
        ),
    )


def filter_identified_languages(
    documents: DataFrame,
    model: TrigramModel,
    config: FusionConfig = FusionConfig(),
    text_column: str = "text",
    host_column: str = "source",
    declared_column: str = "lang",
) -> DataFrame:
    """Return the rows accepted by :func:`identify_languages`, with all columns unchanged."""
    key = row_key(xxhash64(text_column), host_column, declared_column)
    evidence = documents.select(key, text_column, declared_column, host_column).toDF(
        "id", "text", "declared", "host"
    )
    rejected = (
        identify_languages(evidence, model, config)
        .filter("NOT accepted")
        .selectExpr("id AS key")
        .distinct()
    )
    return (
        LookupTable.of(rejected, "rejected")
        .onto(to_keyed_rows(documents, key), "key", "left_anti")
        .select("row.*")
    )
