"""Detect and redact credentials using regex and proximity matching. Everything runs in the JVM.

A usable credential consists of a secret and the identifier or endpoint it belongs to. Strong patterns match a
distinctive format and are always reported. Most matches are weak candidates, such as any long random string or
``user = ann``, and would cause too many false positives on their own. They are reported only if an interval join
finds a complementary match nearby in the same scope (a paragraph or configuration section).

Texts are scanned once, and only the match offsets are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.llm.documents import (
    select_keyed_rows,
    select_keyed_texts,
    materialize_with_row_ids,
    sanitize_text,
)
from shelfscore.plans.projection import with_columns_no_pushdown
from shelfscore.plans.scratch import materialize, materialize_with_metrics
from shelfscore.plans.skew import broadcast_if_small

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule for one component of a credential.

    The reported span is the ``value`` that follows the ``lead`` prefix. Both are Java regexes and must have no
    capturing groups. Matches are leftmost and non-overlapping; values shorter than ``min_length`` are then dropped.

    ``cue`` is a cheaper prefilter regex. It runs on the text with a space prepended, and must match whenever the
    full pattern does. Only texts that pass are searched, and patterns with the same prefilter share one scan for it.
    """

    kind: str
    role: str
    value: str
    lead: str = ""
    min_length: int = 1
    strong: bool = False
    cue: str = ""


def _assignment_pattern(names: str) -> str:
    return rf"""(?i:{names})["']?\x20*[:=]\x20*["']?"""


_KEY_CHAR_CLASS = "[A-Za-z0-9+/_-]"
# Setting names that indicate a secret with high and low confidence.
_HIGH_CONFIDENCE_NAMES = "password|passwd|secret|token|api_?key"
_LOW_CONFIDENCE_NAMES = "pwd|pass(?:word|phrase)?|[_-]key|credentials?"

# Both prefilters fail on their first character at most positions, so names are compared only before a ":" or "=".
_ASSIGNMENT_PREFILTER = rf"""[:=](?<=\x20\x20.|(?i:{_HIGH_CONFIDENCE_NAMES}|{_LOW_CONFIDENCE_NAMES})["']?\x20?.)"""
_LONG_TOKEN_PREFILTER = "[^+-z][+-z]{20,}"

# Strong patterns, which are always reported, come first, followed by the weak ones.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        "[A-Za-z0-9+/_.=-]+",
        _assignment_pattern(_HIGH_CONFIDENCE_NAMES),
        6,
        strong=True,
        cue=_ASSIGNMENT_PREFILTER,
    ),
    CredentialPattern(
        "access",
        IDENTIFIER,
        "AKIA[A-Z0-9]{16,}",
        strong=True,
        cue=_LONG_TOKEN_PREFILTER,
    ),
    CredentialPattern(
        "hex", SECRET, "[0-9a-f]{24,}", strong=True, cue=_LONG_TOKEN_PREFILTER
    ),
    CredentialPattern(
        "setting",
        SECRET,
        r"""[^\s"',;\[][^\s"',;]*""",
        _assignment_pattern(_LOW_CONFIDENCE_NAMES),
        6,
        cue=_ASSIGNMENT_PREFILTER,
    ),
    CredentialPattern("url_password", SECRET, r"[^\s/@\[]++(?=@)", r"://[^\s:/@]*+:"),
    CredentialPattern(
        "opaque",
        SECRET,
        f"(?<!{_KEY_CHAR_CLASS})(?={_KEY_CHAR_CLASS}{{32}})(?={_KEY_CHAR_CLASS}*[a-z])(?={_KEY_CHAR_CLASS}*[A-Z])(?={_KEY_CHAR_CLASS}*[0-9])"
        f"{_KEY_CHAR_CLASS}{{32,}}+={{0,2}}",
        cue=_LONG_TOKEN_PREFILTER,
    ),
    CredentialPattern(
        "login",
        IDENTIFIER,
        r"[\w.@+-]+",
        _assignment_pattern("user(?:_?name)?|login|uid|(?:client|account|app|key)_?id"),
    ),
    CredentialPattern("url_user", IDENTIFIER, r"[^\s:/@\[]++(?=:[^\s/@]++@)", "://"),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        r"[A-Za-z0-9][\w.:/-]*\w",
        r"(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|smtps?|ldaps?)://(?:[^\s/@]++@)?"
        rf"|://[^\s/@]++@|https?://(?=(?:api|auth|login|s3)[.-])|{_assignment_pattern('host(?:name)?|server|endpoint')}",
    ),
)

# A scope ends at a blank line, or before a section header such as "[production]".
_SCOPE_END = CredentialPattern(
    "scope_end", "", r"\n(?=[ \t\r]*+\n|\[[\w .-]{1,80}\][ \t\r]*+\n)"
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 200,
) -> DataFrame:
    """Scan for credentials and return ``doc_id``, ``spans`` and ``row_key`` for each row.

    A span holds the ``start`` and exclusive ``end`` of its value in code points, the ``match_start`` of its prefix,
    its ``kind`` and a ``linked`` flag. A secret and an identifier or endpoint are linked when they are at most
    ``reach`` characters apart. Spans are sorted by start, then by the order of ``patterns``.

    Texts are never truncated, and null or empty texts have no spans. Rows are processed independently, so null and
    duplicate ids pass through. Other columns are ignored, and empty input returns no rows.
    """
    scanned = materialize_with_row_ids(
        _matches(select_keyed_texts(docs), patterns), "secret-matches"
    )
    candidates = materialize(_find_candidates(scanned, patterns), "credential-parts")
    findings = candidates.filter("strong").withColumn("linked", F.lit(False))
    findings = findings.unionByName(
        _filter_paired_candidates(candidates, reach).withColumn("linked", F.lit(True))
    )
    fields = "start", "part", "end", "match_start", "kind"
    distinct = findings.groupBy("row", *fields).agg(F.bool_or("linked").alias("linked"))
    sorted_spans = F.sort_array(F.collect_list(F.struct(*fields, "linked")))
    spans = distinct.groupBy("row").agg(
        F.transform(sorted_spans, lambda span: span.dropFields("part")).alias("spans")
    )
    rows = scanned.join(spans, "row", "left")
    return rows.select(
        "row_key.doc_id", F.coalesce("spans", F.array()).alias("spans"), "row_key"
    )


def _matches(texts: DataFrame, patterns: Sequence[CredentialPattern]) -> DataFrame:
    """Return each row's ``matches``. Patterns that need a nearby secret run only on texts that may contain one."""
    prefilters = list(dict.fromkeys(pattern.cue for pattern in patterns if pattern.cue))
    padded = F.concat(F.lit(" "), "text")
    flagged = with_columns_no_pushdown(
        texts,
        cued=F.array(*(F.regexp_like(padded, F.lit(regex)) for regex in prefilters)),
    )

    def extract_matches(index: int, pattern: CredentialPattern) -> Column:
        """Return each match's value length, full length, and end offset relative to the previous match's end."""
        regex = F.lit(f"(?:{pattern.lead})({pattern.value})")
        matches, values = (
            F.regexp_extract_all("text", regex, group) for group in (0, 1)
        )
        segments = F.arrays_zip(
            F.split("text", regex).alias("gap"),
            matches.alias("match"),
            values.alias("value"),
        )
        relative_spans = F.transform(
            F.filter(segments, lambda segment: segment["match"].isNotNull()),
            lambda segment: F.struct(
                F.lit(index).alias("part"),
                (F.length(segment["gap"]) + F.length(segment["match"])).alias(
                    "advance"
                ),
                F.length(segment["value"]).alias("length"),
                F.length(segment["match"]).alias("match_length"),
            ),
        )
        passes_prefilter = (
            F.col("cued")[prefilters.index(pattern.cue)] if pattern.cue else F.lit(True)
        )
        return F.when(
            passes_prefilter & F.regexp_like("text", regex), relative_spans
        ).otherwise(F.array())

    primary, dependent = [], []
    for index, pattern in enumerate([*patterns, _SCOPE_END]):
        (primary if pattern.strong or pattern.role == SECRET else dependent).append(
            extract_matches(index, pattern)
        )
    with_primary = with_columns_no_pushdown(flagged, leading=F.concat(*primary))
    matches = F.when(F.size("leading") > 0, F.concat("leading", *dependent))
    return with_primary.select("row_key", matches.alias("matches"))


def _find_candidates(
    scanned: DataFrame, patterns: Sequence[CredentialPattern]
) -> DataFrame:
    """Return one row per candidate match, with its ``start``, ``end`` and ``scope`` index within the text."""

    def lookup_attribute(attribute: str) -> Column:
        return F.get(
            F.lit([getattr(pattern, attribute) for pattern in patterns]), F.col("part")
        ).alias(attribute)

    matches = scanned.select(
        "row", F.posexplode("matches").alias("number", "match")
    ).select("row", "number", "match.*")
    with_end = matches.repartition("row").withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy("row", "part").orderBy("number")),
    )
    scope = F.count_if(F.col("part") == len(patterns)).over(
        Window.partitionBy("row").orderBy("end")
    )
    return (
        with_end.withColumns({"scope": scope, "start": F.col("end") - F.col("length")})
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .filter(F.col("length") >= lookup_attribute("min_length"))
        .select(
            "row",
            "scope",
            "start",
            "end",
            "match_start",
            "part",
            *map(lookup_attribute, ("kind", "role", "strong")),
        )
    )


def _filter_paired_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Keep candidates that have a complementary, non-overlapping match within ``reach`` characters.

    The distance between two matches depends only on their nearest ends. Start and end offsets are binned, and each
    is joined only to its own and the two adjacent bins, so the cost stays linear even for texts full of credentials.
    """
    bins = [F.floor(F.col(column) / (reach + 1)) for column in ("start", "end")]
    nearby_bins = F.array_distinct(
        F.array(*(bin_id + offset for bin_id in bins for offset in (-1, 0, 1)))
    )
    left = candidates.withColumn(
        "cell", F.explode(F.array_distinct(F.array(*bins)))
    ).alias("own")
    right = candidates.withColumn("cell", F.explode(nearby_bins)).alias("other")
    gap = F.greatest(
        F.col("own.start") - F.col("other.end"), F.col("other.start") - F.col("own.end")
    )
    key_conditions = [
        F.col(f"own.{name}") == F.col(f"other.{name}")
        for name in ("row", "scope", "cell")
    ]
    is_complementary = (F.col("own.role") == SECRET) == (F.col("other.role") != SECRET)
    return left.join(
        right, [*key_conditions, is_complementary, gap.between(0, reach)], "left_semi"
    ).drop("cell")


def redact_secrets(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 200,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the spans of ``text`` reported by :func:`scan_secrets` with ``placeholder``.

    Overlapping or adjacent spans are merged. Rows without spans, including those with null text, are unchanged.
    In redacted rows, ``length_column`` is updated to the new character count if that column exists.
    All other columns are preserved regardless of their names, and all rows are kept, including duplicates.
    """
    findings, metrics = materialize_with_metrics(
        scan_secrets(docs, patterns, reach)
        .filter(F.size("spans") > 0)
        .select("row_key", "spans")
        .distinct(),
        "secret-spans",
        spans=F.zeroifnull(F.sum(F.size("spans"))),
    )
    rows = select_keyed_rows(docs).join(
        broadcast_if_small(findings, metrics["spans"]), "row_key", "left"
    )
    redacted = F.array_join(
        _split_around_spans(sanitize_text("document.text"), F.col("spans")), placeholder
    )
    rows = with_columns_no_pushdown(
        rows, cleaned=F.when(F.isnotnull("spans"), redacted)
    )
    document = F.col("document").withField(
        "text", F.coalesce("cleaned", "document.text")
    )
    if length_column in docs.columns:
        document = document.withField(
            length_column, F.coalesce(F.length("cleaned"), document[length_column])
        )
    return rows.select(document.alias("document")).select("document.*")


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after the spans, which must be sorted by start."""
    # With starts and ends sorted independently, no span covers the text between end n and start n + 1.
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long")).alias(
            "start"
        ),
        F.array_append(spans["start"], (F.length(text) + 1).cast("long")).alias("end"),
    )
    gaps = F.filter(gaps, lambda gap, index: (gap["start"] < gap["end"]) | (index == 0))

    def extract_gap(utf32: Column, gap: Column) -> Column:
        content = F.substring(
            utf32,
            (4 * gap["start"] + 1).cast("int"),
            (4 * (gap["end"] - gap["start"])).cast("int"),
        )
        return F.decode(
            F.concat(F.lit("\N{BYTE ORDER MARK}".encode("utf-32-be")), content),
            "UTF-32",
        )

    # Slicing UTF-8 would rescan the text for every substring, so encode it once as fixed-width UTF-32.
    encoded = F.array(F.encode(text, "UTF-32"))
    return F.flatten(
        F.transform(
            encoded,
            lambda utf32: F.transform(gaps, lambda gap: extract_gap(utf32, gap)),
        )
    )
