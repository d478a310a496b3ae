"""Column expressions for computing a row's Hilbert curve index over multiple columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashgauge.llm.columns import lookup_range
from crashgauge.operators.ordered import with_running_totals
from crashgauge.sources.tables import scratch_table

MAX_DIMENSIONS = 5
MAX_BITS = 12


def quantile_cells(
    df: DataFrame, dimensions: Sequence[Column], bits: int
) -> list[DataFrame]:
    """Bin each dimension into ``2 ** bits`` quantile cells and return the minimum ``value`` of each non-empty ``cell``.

    Values are assigned to cells by their exact rank among all rows, nulls first. Cells therefore preserve the sort
    order of any data type and are roughly equal in size, regardless of skew.
    """
    value_cols = [f"value_{dim_index}" for dim_index in range(len(dimensions))]
    dimension_structs = [
        F.struct(
            F.lit(dim_index).alias("dimension"),
            *(
                F.when(F.lit(name == active_col), value).alias(name)
                for name, value in zip(value_cols, dimensions, strict=True)
            ),
        )
        for dim_index, active_col in enumerate(value_cols)
    ]
    counts_df = (
        df.select(F.inline(F.array(*dimension_structs)))
        .groupBy("dimension", *value_cols)
        .agg(F.count("*").alias("rows"))
    )
    cell = F.expr(
        f"CAST((2 * rows_so_far - rows) * {2**bits} DIV (2 * rows_total) AS INT)"
    ).alias("cell")
    cells_df = scratch_table(
        with_running_totals(counts_df, ["dimension"], value_cols, ["rows"])
        .groupBy("dimension", cell)
        .agg(F.min(F.struct(*value_cols)).alias("least"))
    )
    return [
        cells_df.filter(F.col("dimension") == dim_index).select(
            F.col("least")[name].alias("value"), "cell"
        )
        for dim_index, name in enumerate(value_cols)
    ]


def cell_of(cells: DataFrame, value: Column) -> Column:
    """Look up the cell containing ``value`` in one of the tables returned by ``quantile_cells``."""
    return lookup_range(cells, value=value)["cell"]


def _build_transition_table(num_dims: int) -> list[int]:
    """Build the table mapping (orientation, corner) to ``next orientation * corner count + corner rank on the curve``.

    A cube's orientation is the corner where the curve enters and the axis along which it exits. Corners are visited in
    Gray code order (Hamilton, "Compact Hilbert Indices", 2006).
    """
    num_corners = 2**num_dims

    def rotate_left(bits: int, shift: int) -> int:
        return (bits << shift | bits >> (num_dims - shift)) % num_corners

    def gray_code(rank: int) -> int:
        return rank ^ rank >> 1

    transitions = [0] * (num_dims * num_corners**2)
    for orientation in range(num_dims * num_corners):
        axis, entry = divmod(orientation, num_corners)
        for rank in range(num_corners):
            odd_rank = rank - 1 | 1
            child_entry = gray_code(odd_rank - 1) if rank else 0
            child_axis = (
                (gray_code(odd_rank) ^ gray_code(odd_rank + 1)).bit_length() - 1
                if rank
                else 0
            )
            next_orientation = (axis + child_axis + 1) % num_dims * num_corners + (
                entry ^ rotate_left(child_entry, axis + 1)
            )
            transitions[
                orientation * num_corners
                + (entry ^ rotate_left(gray_code(rank), axis + 1))
            ] = (next_orientation * num_corners + rank)
    return transitions


def hilbert_index(cells: Column, num_dims: int, bits: int) -> Column:
    """Return the Hilbert index of a point given as an array of cells. Consecutive indices map to adjacent cells."""
    if not (1 <= num_dims <= MAX_DIMENSIONS and 1 <= bits <= MAX_BITS):
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions of 1 to {MAX_BITS} bits"
        )
    num_corners = 2**num_dims
    transitions = F.lit(_build_transition_table(num_dims))

    def make_state(orientation: Column, index: Column) -> Column:
        return F.struct(
            orientation.alias("orientation"), index.cast("bigint").alias("index")
        )

    def encode_point(point: Column) -> Column:
        def descend(state: Column, level: Column) -> Column:
            corner = sum(
                F.getbit(point[axis], level) * 2**axis for axis in range(num_dims)
            )
            transition = F.get(transitions, state["orientation"] * num_corners + corner)
            return make_state(
                F.shiftright(transition, num_dims),
                state["index"] * num_corners + transition % num_corners,
            )

        return F.aggregate(
            F.lit(list(reversed(range(bits)))), make_state(F.lit(0), F.lit(0)), descend
        )["index"]

    # Wrap the point in an array so it is evaluated once instead of at every level.
    return F.transform(F.array(cells), encode_point)[0]
