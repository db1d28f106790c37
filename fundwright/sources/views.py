"""SQL views over the current snapshot of an output table."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame

# Spark's placeholder for a null partition value in folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def define_view(name: str, df: DataFrame, root: str, partition: str | None) -> None:
    """Atomically create or update a view over the Parquet folders that `df` reads under `root`.

    The view is plain SQL over a fixed set of immutable folders, so it can be persisted in a catalog
    and readers never hold a stale file listing.
    """
    depth = 2 if partition else 1
    folders = {
        unquote("/".join(file.split("/")[-depth - 1 : -1])) for file in df.inputFiles()
    }
    exprs = {column: f"`{column}`" if folders else "NULL" for column in df.columns}
    if folders and partition:
        # The value is percent-encoded twice: as a folder name and as a URI. Plus signs are literal.
        encoded = (
            "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 1)"
        )
        decoded = f"url_decode(url_decode(replace({encoded}, '+', '%252B')))"
        exprs[partition] = (
            f"nullif(substring({decoded}, {len(partition) + 2}), '{_NULL_PARTITION}')"
        )
    columns = ", ".join(
        f"CAST({exprs[col]} AS {dtype}) AS `{col}`" for col, dtype in df.dtypes
    )
    patterns = ",".join(
        re.sub(r"[][{}*?,\\]", r"\\\g<0>", folder) for folder in sorted(folders)
    )
    from_clause = f"FROM parquet.`{f'{root}/{{{patterns}}}'.replace('`', '``')}`"
    # Use ALTER because replacing a view drops it first, so a reader could find it missing.
    spark = df.sparkSession
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(
        f"{command} VIEW {name} AS SELECT {columns} {from_clause if folders else 'WHERE false'}"
    )
