"""Print results to the console."""

from pyspark.sql import Column, DataFrame

from claimdesk.scratch import checkpoint

CELL_WIDTH = 20
SHOWN_ROWS = 20


def show(df: DataFrame, cut_cells: bool = True) -> None:
    """Print the first twenty rows. Spark scans only as much of the table as it needs to produce them."""
    df.show(SHOWN_ROWS, truncate=CELL_WIDTH if cut_cells else False)


def show_and_return(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Checkpoint a small result to avoid recomputation, print its first rows untruncated, and return all rows."""
    df = checkpoint(df)
    if sort_cols:
        df = df.orderBy(*sort_cols)
    show(df, cut_cells=False)
    return df
