"""Publish a store's tables as views in the Spark catalog."""

from __future__ import annotations

from collections import defaultdict

from bondmill.sources.store import Release


def publish_view(
    release: Release, table: str, database: str, view_name: str, columns: str = "*"
) -> str:
    """Create or replace a permanent view of the table as of this release and return its qualified name.

    Replacing a view is atomic in the catalog, so readers see the old rows or the new, never a mix.
    """
    spark = release.store.spark
    schema = release.tables[table].layout
    # Folders written before a column was added lack that column, so it resolves to the preceding NULL alias.
    null_defaults = ", ".join(f"NULL AS {_quote_identifier(c)}" for c in schema)
    casts = ", ".join(
        f"CAST({_quote_identifier(c)} AS {schema[c]}) AS _{i}"
        for i, c in enumerate(schema)
    )
    aliases = ", ".join(f"_{i} AS {_quote_identifier(c)}" for i, c in enumerate(schema))

    def build_select(source: str) -> str:
        return f"SELECT {aliases} FROM (SELECT {null_defaults}, {casts} {source})"

    selects = [
        build_select(f"FROM parquet.{_quote_identifier(path)}")
        for path in _get_table_paths(release, table)
    ]
    union_sql = " UNION ALL ".join(selects) or build_select("WHERE false")
    qualified_name = f"{_quote_identifier(database)}.{_quote_identifier(view_name)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_name} AS SELECT {columns} FROM ({union_sql})"
    )
    return qualified_name


def _get_table_paths(release: Release, name: str) -> list[str]:
    """Return the table's paths, combining folders known to share a schema into glob patterns.

    Schema evolution is additive, so once an appended folder has the full schema, all later ones do too.
    """
    store, table = release.store, release.tables[name]
    if table.partitioned_by is not None:
        return _build_glob_patterns(table.folders)
    for index, folder in enumerate(table.folders[:-1]):
        is_appended = folder.rpartition("/")[0] == f"{store.root}/{name}"
        if (
            is_appended
            and dict(store.spark.read.parquet(folder).dtypes) == table.layout
        ):
            return table.folders[:index] + _build_glob_patterns(table.folders[index:])
    return table.folders


def _build_glob_patterns(folders: list[str]) -> list[str]:
    """Group folders by parent directory and return one glob pattern per parent."""
    children_by_parent = defaultdict(list)
    for parent, _, child in (folder.rpartition("/") for folder in folders):
        children_by_parent[parent].append(child)
    return [
        f"{parent}/{{{','.join(children)}}}"
        for parent, children in children_by_parent.items()
    ]


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
