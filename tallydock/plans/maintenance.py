"""Maintenance for a warehouse that has accumulated many small loads."""

from collections import Counter

from tallydock.sources.warehouse import Warehouse


def compact(store: Warehouse, max_loads: int = 1) -> list[str]:
    """Compact each partition that spans more than ``max_loads`` loads into evenly sized files.

    Loads already limit fragmentation, so this is optional. Run it between loads: if another job commits to the same
    table concurrently, the later commit fails. Returns the names of the compacted tables.
    """
    compacted_tables = []
    for table in store.snapshot().tables().values():
        with store.load() as load:
            partition_by_folder = {
                folder: folder.partition("/")[2] for folder in load.folders(table)
            }
            load_counts = Counter(partition_by_folder.values())
            if fragmented := [
                folder
                for folder, partition in partition_by_folder.items()
                if load_counts[partition] > max_loads
            ]:
                load.merge(table, fragmented)
                compacted_tables.append(table.name)
    return compacted_tables


def find_unused_folders(store: Warehouse) -> list[str]:
    """Return the folders of superseded, failed or in-progress loads.

    They are not deleted, since only the warehouse owner knows when old versions no longer have readers.
    """
    snapshot, unused = store.snapshot(), []
    for name, table in snapshot.tables().items():
        table_path, referenced = f"{store.root}/{name}", set(snapshot.folders(name))
        for load_folder in (
            store.files.names_in(table_path) if store.files.exists(table_path) else ()
        ):
            folders = store.files.partitions_in(
                table_path, load_folder, table.partitions
            ) or [load_folder]
            unused += [
                f"{table_path}/{folder}"
                for folder in folders
                if folder not in referenced
            ]
    return sorted(unused)
