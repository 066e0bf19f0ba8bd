"""Histogram bins and the Population Stability Index (PSI), as SQL expressions."""

from collections.abc import Sequence

from txrisk.functions.literals import sql_value

# Added to both proportions inside the logarithm so an empty bin yields a large but finite term.
PSI_EPSILON = 1e-6


def bin_index(value: str, edges: Sequence[float | str]) -> str:
    """Return a value's bin index given ``k + 1`` ascending edges (numbers or SQL expressions).

    Bins are zero-indexed and include their lower edge; the last also includes its upper edge.
    Values below the first edge map to -1, values above the last map to ``k`` and nulls stay null.
    """
    *lower, upper = (
        edge if isinstance(edge, str) else sql_value(float(edge)) for edge in edges
    )
    cases = " ".join(
        f"WHEN {value} < {edge} THEN {i - 1}" for i, edge in enumerate(lower)
    )
    k = len(lower)
    return f"CASE {cases} WHEN {value} <= {upper} THEN {k - 1} WHEN {value} > {upper} THEN {k} END"


def bin_counts(bin_col: str, n_bins: int, weight: str) -> str:
    """Aggregate bin indices into an array of weighted counts per bin, including empty bins."""
    sums = (
        f"coalesce(sum(if({bin_col} = {i}, {weight}, 0)), 0)" for i in range(n_bins)
    )
    return f"array({', '.join(sums)})"


def shares(counts: str, total: str) -> str:
    """Normalize an array of counts to proportions of ``total``. All are 0 if there are no rows."""
    return f"transform({counts}, in_bin -> in_bin / greatest({total}, 1))"


def psi_term(actual: str, expected: str) -> str:
    """Compute one bin's non-negative PSI contribution from its actual and expected proportions."""
    ratio = f"({actual} + {PSI_EPSILON}D) / ({expected} + {PSI_EPSILON}D)"
    return f"({actual} - {expected}) * ln({ratio})"


def psi(actual: str, expected: str) -> str:
    """Compute the PSI of two arrays of bin proportions: 0 if equal, larger as they diverge."""
    terms = f"zip_with({actual}, {expected}, (a, e) -> {psi_term('a', 'e')})"
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"
