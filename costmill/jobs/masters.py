"""Import master files and maintain the alias dictionary."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from costmill.jobs.imports import import_inbox
from costmill.operators import dictionary
from costmill.sources.inbox import Inbox
from costmill.sources.scratch import checkpoint
from costmill.sources.warehouse import Warehouse


def import_with_aliases(
    warehouse: Warehouse, inboxes: Sequence[Inbox], today: date
) -> DataFrame:
    """Load the inboxes, migrate aliases to new names, and return the names that were retired or added.

    The snapshot of names that the dictionary was last reviewed against is overwritten only at the end,
    so a rerun still detects the renames if the job was interrupted after the import.
    """
    reviewed_table = warehouse.table("reviewed_names")
    terms_table = warehouse.table("search_terms")
    if not reviewed_table.exists():
        reviewed_table.overwrite(warehouse.masters().entries())
    for inbox in inboxes:
        import_inbox(warehouse, inbox)

    current_names = warehouse.masters().entries()
    old_terms = terms_table.read()
    changes = checkpoint(dictionary.name_changes(reviewed_table.read(), current_names))
    new_terms = terms_table.publish(
        dictionary.migrate_aliases(old_terms, changes, today)
    )
    reviewed_table.overwrite(current_names)
    return dictionary.with_entry_counts(changes, old_terms, new_terms)
