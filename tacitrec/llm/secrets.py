"""Credential detection and redaction, with a random forest to filter out false positives.

A permissive regex extracts candidates. The forest, trained on labelled findings, scores each one from its length,
character class transitions, dictionary word coverage, file path and surrounding context.
Scanning uses only built-in Spark functions, and redaction requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    greatest,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tacitrec.core.scratch import stage_table
from tacitrec.llm.forest import RandomForest

REDACTED = "[REDACTED]"

# Names that indicate a credential, and names that indicate a benign random-looking value. The shortest names must be
# at the start of a word, to avoid matching the ends of "compass" and "monkey".
_SECRET_NAME_PATTERN = (
    r"pass(?:word|wd|phrase)|pwd|secret|token|credentials?|bearer|authorization"
    r"|(?:api|access|private|secret)key|(?<![a-z])(?:pass|auth|key)"
)
_BENIGN_NAME_PATTERN = r"sha\d*|md5|hash|digest|checksum|commit|revision|etag|uuid|guid|id|integrity|version|public[_ ]key"

_TOKEN_CHAR_PATTERN = r"[A-Za-z0-9_+/-]"
_QUOTE_PATTERN = r"[\x22']"
_WHITESPACE_PATTERN = r"[\x20\t]{0,16}"
_ASSIGNMENT_PATTERN = rf"(?:=>|[=:]){_WHITESPACE_PATTERN}"
_PEM_LABEL_PATTERN = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PEM_LINE_PATTERN = (
    r"(?:Proc-Type|DEK-Info): \S++|(?:Version|Comment): [^\n\\]++|[A-Za-z0-9+/=]{16,}+"
)

# One pattern per candidate type. If several match at the same position, the first takes precedence.
_PATTERNS_BY_TYPE = {
    "private key block": (
        rf"-----BEGIN {_PEM_LABEL_PATTERN}(?:(?:\s|\\n)++(?:{_PEM_LINE_PATTERN}))++(?:[A-Za-z0-9+/=\s\\]{{0,32}}-----END {_PEM_LABEL_PATTERN})?"
    ),
    "web token": r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    "password in a URL": r"(?<=:)(?<=://[\w.%-]{0,32}:)[^\s/@]++(?=@)",
    "parameter of a URL": r"(?<==)[\w.%+/~-]{6,}+(?=&[\w.-]++=)",
    "quoted password": (
        rf"(?<={_QUOTE_PATTERN})(?<=(?i:password|passwd|pwd|secret){_QUOTE_PATTERN}?{_WHITESPACE_PATTERN}:?{_ASSIGNMENT_PATTERN}{_QUOTE_PATTERN})"
        rf"[^\s\x22']{{6,}}+(?={_QUOTE_PATTERN})"
    ),
    "long token that is no plain word": (
        rf"(?={_TOKEN_CHAR_PATTERN}{{16}})(?=A[KS]IA[A-Z0-9]{{16}}|{_TOKEN_CHAR_PATTERN}*?(?:[0-9]|[a-z][A-Z])){_TOKEN_CHAR_PATTERN}++"
        r"(?:={1,2}(?![\w\x22']))?(?![=!@#$%^&*]\w)"
    ),
    "value of a name, an element or an option": (
        rf"(?:(?<![\w.,] )(?<={_ASSIGNMENT_PATTERN}{_QUOTE_PATTERN}?)|(?<=>)(?<=(?i:password|secret|token|key)>)"
        r"|(?<=--(?:password|secret|token|api-key) ))"
        r"(?!//|--|(?i:bearer) )[^\s\x22'=:,;<>()\[\]]{6,}+(?![=:]\S)"
    ),
}
# The leading lookbehind lets the regex engine quickly skip positions inside words.
CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHAR_PATTERN})(?=\S{{6}})(?:{'|'.join(_PATTERNS_BY_TYPE.values())})"
)

# Common words in identifiers and placeholders. If one word is a prefix of another, the longer one comes first.
DICTIONARY_WORDS = (
    "access account admin api application auth base buffer cache change check class client code config connect content "
    "context control count create data default delete demo dummy enter environ env error event example factory fake "
    "false field file filter format get handle header here host http image index info input insert item key label "
    "length list load local manager message model name none null number object option order output page param password "
    "pass path placeholder private process provider public query read redacted replace request required response "
    "result sample secret server service session set size source state store stream string table test text the this "
    "time todo token true type update user util value version view write your"
).split()

# Credential prefixes used by well-known services.
_SERVICE_PREFIX_PATTERN = (
    r"^(?:A[KS]IA[A-Z0-9]{16}$|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|sk-|AIza|eyJ|-----BEGIN"
    r"|hf_[A-Za-z]{34,}$|npm_[A-Za-z0-9]{36}$)"
)
# Matches the text immediately before a credential: its name, an authorization scheme, or the username in a URL.
_SECRET_CONTEXT_PATTERN = (
    rf"(?:{_SECRET_NAME_PATTERN}){_QUOTE_PATTERN}?\s*(?:=>|:=|[=:>])\s*{_QUOTE_PATTERN}?$|--[\w-]*(?:{_SECRET_NAME_PATTERN}) $"
    r"|bearer $|authorization\W+(?:basic|token) $|://\S*:$"
)
_CONTEXT_CHARACTERS = 48


def extract_candidate_features(
    candidate: Column, before: Column, after: Column, path: Column
) -> Column:
    """Return a candidate's numeric features as a struct. A null path or context is treated as empty."""
    before = right(coalesce(before, lit("")), lit(_CONTEXT_CHARACTERS))
    before = lower(regexp_replace(before, "(?<=[a-z])(?=Key|Pass|Auth|Id)", "_"))
    after = lower(left(coalesce(after, lit("")), lit(_CONTEXT_CHARACTERS)))
    path = lower(coalesce(path, lit("")))
    length = greatest(F.length(candidate), lit(1))

    def match_coverage(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(candidate, pattern, "")) / length

    def matches_per_char(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    features = {
        "length": length,
        "transitions": matches_per_char(r"[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++"),
        "digit_transitions": matches_per_char(r"[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])"),
        "standstills": matches_per_char(r"(.)(?=\1)"),
        "digits": match_coverage("[0-9]"),
        "capitals": match_coverage("[A-Z]"),
        "separators": match_coverage(r"[-_./{}]"),
        "dictionary_coverage": match_coverage(f"(?i){'|'.join(DICTIONARY_WORDS)}"),
        "service_prefix": candidate.rlike(_SERVICE_PREFIX_PATTERN),
        "settings_path": path.rlike(
            r"\.env|config|settings|credentials|secrets|\.(?:ini|ya?ml|properties|pem)$"
        ),
        "sample_path": path.rlike(r"test|example|sample|fixture|docs?/|\.md$"),
        "checksum_path": path.rlike(r"lock|\.sum$|checksum|\.svg$"),
        "secret_name_before": before.rlike(_SECRET_CONTEXT_PATTERN),
        "secret_word_near": before.rlike(
            rf"(?<![a-z])(?:{_SECRET_NAME_PATTERN})(?![a-z])"
        ),
        "harmless_name_before": before.rlike(
            rf"(?<![a-z])(?:{_BENIGN_NAME_PATTERN})[\s=:\x22']+$"
        ),
        "code_after": after.rlike(r"^(?:[(\[]|\.[a-z])"),
    }
    return struct(
        [feature.cast("double").alias(name) for name, feature in features.items()]
    )


def _truncate_middle(piece: Column) -> Column:
    """Drop the middle of a long text segment, which is outside the context window of any neighbouring candidate."""
    context_size = lit(_CONTEXT_CHARACTERS)
    return when(
        F.length(piece) > 2 * context_size,
        concat(left(piece, context_size), right(piece, context_size)),
    ).otherwise(piece)


def _get_candidate_context(segments: Column, index: Column) -> tuple[Column, Column]:
    """Return the text before and after candidate ``index``, given ``segments`` of alternating gaps and candidates.

    Candidates are never empty, so two segments per character always fill the context window. Slicing the text by
    offset instead would rescan it from the start for every candidate.
    """
    position = 2 * index + 1
    context_size = lit(_CONTEXT_CHARACTERS)
    count = least(position, 2 * context_size)
    before = F.slice(segments, position - count + 1, count)
    after = F.slice(segments, position + 2, 2 * context_size)
    return substring(array_join(before, ""), -context_size, context_size), substring(
        array_join(after, ""), 1, context_size
    )


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets with a trained random forest, flagging candidates that score at least ``threshold``.

    Texts are scanned in full. Null or empty text has no secrets, and a null path is treated as empty. Columns that a
    method does not reference may have any name. Empty input produces an empty result.
    """

    forest: RandomForest
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        num_trees: int = 24,
        max_depth: int = 10,
        seed: int = 0,
    ) -> SecretScanner:
        """Train a scanner on all rows of ``candidate``, ``before``, ``after``, ``path`` and ``is_secret``.

        Rows with a null candidate or label are dropped. If no rows remain, every candidate is classified as a secret.
        """
        features = extract_candidate_features(
            *map(col, ("candidate", "before", "after", "path"))
        ).alias("features")
        examples = findings.dropna(subset=["candidate", "is_secret"]).select(
            features, "is_secret"
        )
        examples = stage_table(
            examples.select("features.*", "is_secret"), "labelled-findings"
        )
        forest = RandomForest.fit(
            examples.table, "is_secret", num_trees, max_depth, seed
        )
        examples.folder.remove()
        return cls(forest)

    def find(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        path_column: str = "path",
    ) -> DataFrame:
        """Return one row per secret: the id, ``start`` (0-based, in code points), ``length`` and model ``score``.

        The secret values are not returned. Findings from duplicate rows are reported once.
        """
        df = documents.select(id_column, text_column, path_column).toDF(
            "id", "text", "path"
        )
        scored = self._scored(df.withColumn("content", xxhash64("text", "path")))
        spans_sql = "transform(candidates, (c, i) -> struct(length(gaps[i]) gap, length(c) length, scores[i] score))"
        # Use an outer explode so that Spark does not infer a filter that would run the regex search a second time.
        spans = scored.selectExpr(
            "id", "content", f"posexplode_outer({spans_sql}) AS (place, found)"
        )
        spans = (
            spans.filter("place IS NOT NULL")
            .select("id", "content", "place", "found.*")
            .distinct()
        )
        end = F.sum(col("gap") + col("length")).over(
            Window.partitionBy("id", "content").orderBy("place")
        )
        findings = spans.select(
            col("id").alias(id_column),
            (end - col("length")).alias("start"),
            "length",
            "score",
        )
        return findings.filter(col("score") >= self.threshold)

    def redact(
        self, documents: DataFrame, text_column: str = "text", path_column: str = "path"
    ) -> DataFrame:
        """Replace each secret in the text column with ``[REDACTED]``, preserving all rows and columns."""
        df = documents.select(struct("*"), text_column, path_column).toDF(
            "row", "text", "path"
        )
        redacted_sql = f"zip_with(candidates, scores, (c, score) -> if(score >= {self.threshold!r}D, '{REDACTED}', c))"
        text = expr(
            f"array_join(zip_with(gaps, {redacted_sql}, (gap, c) -> concat(gap, coalesce(c, ''))), '')"
        )
        return (
            self._scored(df)
            .select(col("row").withField(text_column, text).alias("row"))
            .select("row.*")
        )

    def _scored(self, df: DataFrame) -> DataFrame:
        """Add each text's ``candidates``, their ``scores``, and the ``gaps`` before, between and after them."""
        gaps, path = col("gaps"), col("path")

        def extract_features(segments: Column) -> Column:
            contexts = transform(
                "candidates",
                lambda _, index: array(*_get_candidate_context(segments, index)),
            )
            return zip_with(
                "candidates",
                contexts,
                lambda c, context: extract_candidate_features(
                    c, context[0], context[1], path
                ),
            )

        interleaved = flatten(
            zip_with(gaps, "candidates", lambda gap, c: array(gap, c))
        )
        # Pass the segments as a lambda argument to build them once per text; Spark would inline a column per candidate.
        features = transform(
            array(transform(interleaved, _truncate_middle)), extract_features
        )[0]
        return (
            df.withColumn("gaps", split("text", CANDIDATE_PATTERN))
            .withColumn(
                "candidates",
                when(
                    size(gaps) > 1,
                    regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0),
                ).otherwise(array()),
            )
            .withColumn("features", features)
            .withColumn(
                "scores", expr(f"transform(features, one -> {self.forest.sql('one')})")
            )
        )
