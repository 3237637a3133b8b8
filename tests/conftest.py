from tests.support.fixtures import (
    data_dir,
    duck,
    large_paths,
    many_slices,
    query_paths,
    spark,
    tables,
    workspace,
)

__all__ = [
    "data_dir",
    "duck",
    "large_paths",
    "many_slices",
    "query_paths",
    "spark",
    "tables",
    "workspace",
]
