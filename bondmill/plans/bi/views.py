"""Publish the views that BI tools query."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bondmill.plans.bi.schema import VIEWS, View
from bondmill.sources.sql_names import publish_view
from bondmill.sources.store import Release

SESSION_PREFIX = "bi_"


def select_view_columns(view: View, df: DataFrame) -> DataFrame:
    return df.selectExpr(*view.columns.split(", "))


def register_temp_view(view: View, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view, prefixed to avoid name collisions with warehouse tables."""
    df.createOrReplaceTempView(SESSION_PREFIX + view.name)
    return df


def publish_views(
    release: Release, database: str | None = None
) -> dict[View, DataFrame]:
    """Create or replace the view for each BI table in the release, and return the views.

    If ``database`` is given, they are permanent catalog views, visible to other sessions and tools.
    Otherwise they are session-scoped temporary views named ``bi_<view>``.
    """
    views = [view for view in VIEWS if view.table in release.tables]
    if database is None:
        return {
            view: register_temp_view(
                view, select_view_columns(view, release.read(view.table))
            )
            for view in views
        }
    view_names = {
        view: publish_view(release, view.table, database, view.name, view.columns)
        for view in views
    }
    return {view: release.store.spark.table(name) for view, name in view_names.items()}
