from tests.fixtures import (
    as_if_large,
    awkward_dir,
    data_dir,
    sample_dir,
    small_dir,
    spark,
    write_tables,
)

__all__ = [
    "as_if_large",
    "awkward_dir",
    "data_dir",
    "sample_dir",
    "small_dir",
    "spark",
    "write_tables",
]
