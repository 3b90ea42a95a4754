"""Service rating: offer scores, technology decoding and block-id hygiene.

A *policy* holds the thresholds and the rated technologies so that every job
rates offers the same way and a caller can change them in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockrate.functions.constants import (
    CLASSES,
    GEOID_LENGTH,
    RATED_TECH_CODES,
    TECHNOLOGIES,
)


@dataclass(frozen=True)
class ServicePolicy:
    """Speed thresholds (Mbps) and the technologies that count toward ratings."""

    served_download: int = 100
    served_upload: int = 20
    underserved_download: int = 25
    underserved_upload: int = 3
    rated_technologies: tuple[int, ...] = RATED_TECH_CODES


DEFAULT_POLICY = ServicePolicy()


def pad_geoid(c: Column | str) -> Column:
    """Left-pad a block id with '0' to 15 characters; longer ids are kept whole.

    A plain ``lpad`` would cut ids longer than the target, so the width is the
    greater of 15 and the value's own length.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.lpad(c, F.greatest(F.length(c), F.lit(GEOID_LENGTH)), "0")


def latency_flag(c: Column | str) -> Column:
    """Any non-zero filed latency value means low latency; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return c != 0


def service_score(
    download: Column | str,
    upload: Column | str,
    low_latency: Column | str,
    policy: ServicePolicy = DEFAULT_POLICY,
) -> Column:
    """2 served, 1 underserved, 0 otherwise.

    ``low_latency`` may be the raw number or the boolean flag.
    """
    dl = F.col(download) if isinstance(download, str) else download
    ul = F.col(upload) if isinstance(upload, str) else upload
    ll = F.col(low_latency) if isinstance(low_latency, str) else low_latency
    low = ll.cast("boolean")
    return (
        F.when(
            low & (dl >= policy.served_download) & (ul >= policy.served_upload), F.lit(2)
        )
        .when(
            low
            & (dl >= policy.underserved_download)
            & (ul >= policy.underserved_upload),
            F.lit(1),
        )
        .otherwise(F.lit(0))
    )


def tech_abbr(code: Column | str) -> Column:
    """Short name of a technology code, null when the code is unknown."""
    code = F.col(code) if isinstance(code, str) else code
    pairs = []
    for num, name, _ in TECHNOLOGIES:
        pairs += [F.lit(num).cast("bigint"), F.lit(name)]
    return F.element_at(F.create_map(*pairs), code.cast("bigint"))


def tech_qualifies(code: Column | str, policy: ServicePolicy = DEFAULT_POLICY) -> Column:
    """True when the technology counts toward service statistics."""
    code = F.col(code) if isinstance(code, str) else code
    return code.isin(*policy.rated_technologies)


def tech_rank(code: Column | str, policy: ServicePolicy = DEFAULT_POLICY) -> Column:
    """Tie-break position of a rated technology (0 wins); null for others."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for pos, num in enumerate(policy.rated_technologies):
        expr = (F.when(code == num, F.lit(pos)) if expr is None
                else expr.when(code == num, F.lit(pos)))
    return expr


def class_rank(c: Column | str) -> Column:
    """Tie-break position of a customer class: R, B, X."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for pos, name in enumerate(CLASSES):
        expr = (F.when(c == name, F.lit(pos)) if expr is None
                else expr.when(c == name, F.lit(pos)))
    return expr


def checked_technology(code: Column | str) -> Column:
    """The code itself, or a job failure naming it when it is not one of the nine."""
    code = F.col(code) if isinstance(code, str) else code
    return F.when(tech_abbr(code).isNotNull(), code).otherwise(
        F.raise_error(F.concat(F.lit("unknown technology code: "),
                               F.coalesce(code.cast("string"), F.lit("null"))))
    )


def checked_class(c: Column | str) -> Column:
    """The class itself, or a job failure naming it when it is not R, B or X."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(*CLASSES), c).otherwise(
        F.raise_error(F.concat(F.lit("unknown customer class: "),
                               F.coalesce(c, F.lit("null"))))
    )
