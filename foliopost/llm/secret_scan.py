"""Secret scanning that distinguishes leaked credentials from copied examples by their number of distinct owners.

Candidates are found by regex. Only their SHA-256 leaves the scanning task, and distinct repositories and owners are
counted per hash across the corpus. A value shared by many unrelated owners comes from a tutorial or a test suite; a
random-looking value with a single owner is likely to be live.

Null or empty texts have no candidates, and long texts are never truncated. All null owners count as one owner, and an
owner's null repositories count as one repository. Duplicate rows produce duplicate spans but don't increase the counts.
Other columns are ignored, and empty input returns no rows.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, inline, when

from foliopost.llm.columns import null_to_empty
from foliopost.llm.words import limit_arrow_batch_size
from foliopost.operators.hot_keys import skew_join
from foliopost.sinks.scratch import Scratch


class Detector(NamedTuple):
    """A regex whose single capture group is the secret.

    Matches are leftmost and non-overlapping. Values shorter than ``min_chars`` are dropped after matching.
    """

    pattern: str
    min_chars: int


# Common credential patterns. Every match should be masked, regardless of ownership.
BASE_DETECTORS = {
    "assign": Detector(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": Detector(r"(AKIA[A-Z0-9]+)", 18),
    "hex": Detector(r"([0-9a-f]{16,})", 16),
}
# Broader patterns, whose matches are only worth reporting when the ownership counts classify them as live.
EXTENDED_DETECTORS = {
    "vendor": Detector(
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]+)",
        20,
    ),
    "bearer": Detector(r"\b(?i:bearer) +([A-Za-z0-9+/_.=~-]{20,})", 20),
    "url_password": Detector(r"://[^ \t-\r/:@]+:([^ \t-\r/@]+)@", 8),
    "private_key": Detector(
        r"PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])", 40
    ),
    "opaque": Detector(r"([A-Za-z0-9+_-]{32,}={0,2})", 32),
}
DETECTORS = BASE_DETECTORS | EXTENDED_DETECTORS

MIN_BITS_PER_CHAR = 3.0

_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|placeholder|change_?me|your[_-]|xxxx|12345678", re.IGNORECASE
)
_CHARACTER_CLASSES = tuple(
    re.compile(pattern) for pattern in ("[0-9]", "[a-z]", "[A-Z]")
)
_OFFSET_FIELDS = dict.fromkeys(("match_start", "start", "end"), pa.int64())
_CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        **_OFFSET_FIELDS,
        "sha256": pa.string(),
        "looks_random": pa.bool_(),
    }
)


def scan_secrets(
    docs: DataFrame,
    owner_col: str,
    repository_col: str,
    example_owners: int = 3,
    example_repositories: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find and classify candidate secrets, returning one row per candidate.

    Each row has the id, ``kind``, ``start``, ``end``, ``sha256``, ``n_repositories`` and ``n_owners``. Its ``verdict``
    is ``example`` if the value has at least ``example_owners`` owners, or has multiple owners and appears in at least
    ``example_repositories`` repositories. Otherwise it is ``unlikely`` if the value doesn't look random, ``live`` if it
    has a single owner, and ``shared`` in the remaining cases.

    Offsets are in code points and ``end`` is exclusive. ``start`` is the offset of the value, and ``match_start`` is
    the offset of the whole match, e.g. of the name in ``token=``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    matches = docs.select(
        col(id_col).alias("id"),
        col(owner_col).alias("owner"),
        col(repository_col).alias("repository"),
        inline(_find_candidates(null_to_empty(text_col))),
    )
    candidates = Scratch(docs.sparkSession).keep(matches)
    ownership_counts = (
        candidates.select("sha256", "owner", "repository")
        .distinct()
        .groupBy("sha256", "owner")
        .count()
        .groupBy("sha256")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )
    is_shared = col("n_owners") > 1
    is_example = (col("n_owners") >= example_owners) | is_shared & (
        col("n_repositories") >= example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(~col("looks_random"), "unlikely")
        .when(is_shared, "shared")
    )
    return skew_join(candidates, ownership_counts, ["sha256"]).select(
        col("id").alias(id_col),
        *("kind", "start", "end", "sha256", "n_repositories", "n_owners"),
        verdict.otherwise("live").alias("verdict"),
        "match_start",
    )


def _find_candidates(text: Column) -> Column:
    combined_pattern = "|".join(detector.pattern for detector in DETECTORS.values())

    @arrow_udf(
        "array<struct<kind string, match_start long, start long, end long, sha256 string, looks_random boolean>>"
    )
    def scan_batch(texts: pa.Array) -> pa.Array:
        # Prefilter with a single Arrow regex pass, which rules out most texts before Python extracts match offsets.
        has_match = pc.match_substring_regex(texts, combined_pattern).to_pylist()
        return pa.array(
            [
                list(_iter_matches(scalar)) if hit else []
                for scalar, hit in zip(texts, has_match)
            ],
            pa.list_(_CANDIDATE_TYPE),
        )

    return scan_batch(text)


def _iter_matches(scalar: pa.StringScalar) -> Iterator[tuple]:
    text = scalar.as_buffer().to_pybytes().decode(errors="replace")
    for kind, (pattern, min_chars) in DETECTORS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(value := match[1]) >= min_chars:
                is_random = _looks_random(value, n_classes=3 if kind == "opaque" else 2)
                if is_random or kind != "opaque":
                    yield kind, match.start(), *match.span(1), hashlib.sha256(
                        value.encode()
                    ).hexdigest(), is_random


def _looks_random(value: str, n_classes: int) -> bool:
    entropy = -sum(
        n * math.log2(n / len(value)) for n in Counter(value).values()
    ) / len(value)
    has_enough_classes = (
        sum(bool(char_class.search(value)) for char_class in _CHARACTER_CLASSES)
        >= n_classes
    )
    return (
        has_enough_classes
        and entropy >= MIN_BITS_PER_CHAR
        and not _PLACEHOLDER_PATTERN.search(value)
    )
