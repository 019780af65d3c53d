"""Map layers. Density is aggregated to grid cells, so the renderer's input does not grow with the accident count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadrisk.functions.geo import HAS_FINITE_POINT, HAS_POINT, grid_cell
from roadrisk.functions.measures import build_aggregates
from roadrisk.operators.ranking import count_by, top_k_per_group

COARSE_CELL_DEGREES = 0.01
FINE_CELL_DEGREES = 0.001

# Binomial smoothing weights by cell offset, approximating a Gaussian with a standard deviation of one cell.
KERNEL = {-2: 1, -1: 4, 0: 6, 1: 4, 2: 1}


def geo_points(accidents: DataFrame) -> DataFrame:
    """Return every accident that has both coordinates, without validating their values."""
    return accidents.where(HAS_POINT).select("accident_id", "lon", "lat")


def fatal_points(accidents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return fatal accidents that have coordinates, captioned with the date and location where available."""
    fatal_df = accidents.where(f"is_fatal = 1 AND {HAS_POINT}")
    return fatal_df.selectExpr(
        *by,
        "accident_id",
        "lon",
        "lat",
        "concat_ws(' ', string(date), location) AS caption",
    )


def density_grid(
    accidents: DataFrame,
    cell_degrees: float = COARSE_CELL_DEGREES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the accidents in each non-empty grid cell, optionally per ``by`` group."""
    cell_cols = (
        grid_cell("lon", cell_degrees).alias("cell_x"),
        grid_cell("lat", cell_degrees).alias("cell_y"),
    )
    return count_by(
        accidents.where(HAS_FINITE_POINT), *by, *cell_cols, into="accidents"
    )


def density_surface(
    accidents: DataFrame, cell_degrees: float = FINE_CELL_DEGREES
) -> DataFrame:
    """Build a smoothed heat map, spreading each accident's weight of 1 over the 5 x 5 cells centred on it.

    The kernel is applied to cell counts rather than individual accidents. It uses integer arithmetic, so the result is
    exact regardless of summation order.
    """
    kernel_sql = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy, {wx * wy} AS weight)"
        for dx, wx in KERNEL.items()
        for dy, wy in KERNEL.items()
    )
    return (
        density_grid(accidents, cell_degrees)
        .selectExpr("*", f"inline(array({kernel_sql}))")
        .selectExpr(
            "cell_x + dx AS cell_x",
            "cell_y + dy AS cell_y",
            "IF(dx = 0 AND dy = 0, accidents, 0) AS own",
            "accidents * weight AS received",
        )
        .groupBy("cell_x", "cell_y")
        .agg(
            *build_aggregates(
                accidents="sum(own)",
                density=f"sum(received) / {sum(KERNEL.values()) ** 2}D",
            )
        )
    )


def map_point_sample(
    accidents: DataFrame,
    key: str = "accident_id",
    per_stratum: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return a stratified sample of up to ``per_stratum`` points per district and outcome.

    The weights sum to the number of accidents with finite coordinates. Sampling uses a hash of the unique ``key``, so
    it is deterministic across reruns and task retries.
    """
    columns = (key, "district", "is_fatal", "lon", "lat")
    # A struct join key is null-safe, so rows with a null district still match.
    points = accidents.where(HAS_FINITE_POINT).selectExpr(
        *columns, "struct(district, is_fatal) AS stratum"
    )
    hash_order = f"xxhash64({key}, {seed:d}), {key}"
    sampled = top_k_per_group(
        points, per_stratum, ["district", "is_fatal"], hash_order, rank="draw_no"
    )
    weight_expr = f"size / least(size, {per_stratum:d}) AS weight"
    return sampled.join(count_by(points, "stratum", into="size"), "stratum").selectExpr(
        *columns, weight_expr
    )
