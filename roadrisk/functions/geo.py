"""Geospatial expressions for coordinates, grid cells and location names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import expr

HAS_POINT = "lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)"
# Spark orders NaN above infinity, so this excludes both.
HAS_FINITE_POINT = "abs(lon) < double('inf') AND abs(lat) < double('inf')"
HAS_LOCATION = "location != ''"

MICRODEGREES_PER_DEGREE = 1_000_000


def grid_cell(coordinate: str, cell_degrees: float) -> Column:
    """Return the index of the grid cell containing a finite coordinate.

    The coordinate is first rounded to integer microdegrees, so floating-point error cannot assign a point on a cell
    boundary, such as 121.52, to the adjacent cell.
    """
    cell_size = round(cell_degrees * MICRODEGREES_PER_DEGREE)
    if cell_size < 1:
        raise ValueError(
            f"A cell must be at least a millionth of a degree wide, not {cell_degrees}"
        )
    magnitude = f"floor(abs({coordinate}) * {MICRODEGREES_PER_DEGREE}D + 0.5D)"
    quotient = f"({magnitude} DIV {cell_size})"
    return expr(
        f"IF({coordinate} >= 0, {quotient}, -{quotient} - IF({magnitude} % {cell_size} > 0, 1, 0))"
    )


def site_name(location: str = "location") -> Column:
    """Normalize a location name: apply NFKC to unify character widths, remove whitespace and lowercase ASCII letters.

    Spark has no Unicode normalization function, so NFKC uses the ICU library that Spark bundles for collations.
    """
    normalized = f"reflect('com.ibm.icu.text.Normalizer', 'compose', {location}, true)"
    without_whitespace = rf"regexp_replace({normalized}, r'\p{{IsWhite_Space}}', '')"
    lowercased = f"translate({without_whitespace}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return expr(f"IF({location} IS NULL, NULL, {lowercased})")
