"""The merge step: apply staged changes to the stored dimension histories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from nightledger.operators.history import STANDARD_POLICY, MergePolicy, merge_versions
from nightledger.plans.warehouse import get_open_folders
from nightledger.schemas import DIMENSIONS, Dimension
from nightledger.session import run_in_parallel
from nightledger.sources.scratch import materialize_with_count, scratch_scope
from nightledger.sources.store import Commit, Store, Write


def merge_staging(
    store: Store,
    key: object,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    policy: MergePolicy = STANDARD_POLICY,
) -> Commit | None:
    """Merge the staging tables into their histories, if anything was staged since the last merge.

    Staging is never truncated, but an already merged row cannot produce a change in a later merge.
    Only folders staged since the last merge are read, so the nightly cost does not grow with staging.
    """
    staged = {}
    for dimension in dimensions:
        merge_numbers = [
            commit.number
            for commit in store.steps("merge")
            if dimension.name in commit.notes["versions"]
        ]
        if unmerged_folders := store.parts(
            dimension.staging, after=max(merge_numbers, default=0)
        ):
            staged[dimension] = store.read(dimension.staging, unmerged_folders)
    return merge_rows(store, "merge", key, staged, policy) if staged else None


@scratch_scope()
def merge_rows(
    store: Store,
    kind: str,
    key: object,
    staged: Mapping[Dimension, DataFrame],
    policy: MergePolicy,
) -> Commit:
    """Merge staged rows into their histories in one commit.

    Only the open rows of histories with changes are rewritten; closed rows stay in the folder of the
    merge that closed them. Old versions are closed and new ones inserted in one atomic write, so
    readers never see a partially updated key.
    """

    def find_new_versions(dimension: Dimension) -> tuple[DataFrame, int]:
        # Materialize the new versions: they are expensive to compute and needed for both closing and inserting.
        return materialize_with_count(
            policy.new_versions(
                staged[dimension], store.read(dimension.history), dimension
            )
        )

    writes = []
    replaced_folders = []
    version_counts = {}
    for dimension, (versions_df, count) in zip(
        staged, run_in_parallel(store.spark, find_new_versions, staged)
    ):
        version_counts[dimension.name] = count
        if count:
            open_df = store.read(dimension.history, get_open_folders(store, dimension))
            writes.append(
                Write(
                    dimension.history,
                    merge_versions(open_df, versions_df, dimension, policy),
                )
            )
            replaced_folders += get_open_folders(store, dimension)
    return store.commit(
        kind, key, writes, release=replaced_folders, notes={"versions": version_counts}
    )
