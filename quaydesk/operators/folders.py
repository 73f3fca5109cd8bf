"""Resolve the folder names in mailbox settings to folder IDs.

A name refers to the Inbox or one of its direct children. More deeply nested folders cannot be loaded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaydesk.functions.payloads import parse_folder_list
from quaydesk.functions.text import folder_key
from quaydesk.operators.keyed import first_per_key, salted_join

INBOX_KEY = "inbox"


def find_folders(requested: DataFrame, folders: DataFrame) -> DataFrame:
    """Add the matching ``folder_id`` for each ``user_email`` and ``folder`` name, or null if there is no match.

    "inbox" matches the Inbox regardless of its display name. Other names match its first child with that name.
    """
    # Include the mailbox in the join key to avoid null-key skew from mailboxes without an Inbox.
    join_keys = ["user_email", "parent_id", "name_key"]
    inboxes = folders.filter("is_inbox").selectExpr(
        "user_email", "folder_id AS parent_id"
    )
    subfolders = folders.filter("parent_id IS NOT NULL").withColumn(
        "name_key", folder_key("display_name")
    )
    children = first_per_key(
        subfolders, join_keys, ["catalog_pos", "folder_id"]
    ).select(*join_keys, "folder_id")
    return (
        requested.withColumn("name_key", folder_key("folder"))
        .join(inboxes, "user_email", "left")
        .join(children, join_keys, "left")
        .selectExpr(
            *requested.columns,
            f"if(name_key = '{INBOX_KEY}', parent_id, folder_id) AS folder_id",
        )
    )


def resolve_folders(mailboxes: DataFrame, folders: DataFrame) -> DataFrame:
    """Resolve and validate every name in each mailbox's folder list.

    ``status`` is ``resolved`` or ``not_found``; an unparseable list produces a single ``bad_list`` row.
    ``mailbox_ok`` is true if all of the mailbox's names resolved. In those mailboxes, ``is_loaded`` marks the
    first name that resolves to each folder.
    """
    folder_lists = mailboxes.select(
        "user_email", parse_folder_list("folder_names").alias("names")
    )
    requested = folder_lists.selectExpr(
        "user_email", "posexplode(coalesce(names, array(NULL))) AS (folder_pos, folder)"
    )
    status_expr = "CASE WHEN folder IS NULL THEN 'bad_list' WHEN folder_id IS NULL THEN 'not_found' ELSE 'resolved' END"
    all_resolved = F.bool_and(F.col("folder_id").isNotNull()).over(
        Window.partitionBy("user_email")
    )
    is_first_name = F.col("folder_pos") == F.min("folder_pos").over(
        Window.partitionBy("user_email", "folder_id")
    )
    validated = find_folders(requested, folders).withColumns(
        {"status": F.expr(status_expr), "mailbox_ok": all_resolved}
    )
    return validated.withColumn("is_loaded", F.col("mailbox_ok") & is_first_name)


def get_folders_to_load(resolved: DataFrame) -> DataFrame:
    """Return the distinct folders of mailboxes that passed validation, each under its first requested name."""
    return resolved.filter("is_loaded").select("folder_id", "folder_pos", "folder")


def resolve_mailboxes(
    requests: DataFrame, mailboxes: DataFrame, folders: DataFrame
) -> DataFrame:
    """Enrich each request with the watched ``folder`` for its ``user_email``, the folder ID and a ``status``.

    ``status`` is ``done`` if the request can be served, otherwise ``unknown_mailbox``, ``no_folder`` or
    ``folder_not_found``.
    """
    watched_folders = find_folders(
        mailboxes.selectExpr("user_email", "watched_folder AS folder"), folders
    ).selectExpr(
        "user_email",
        "folder",
        "if(folder != '', folder_id, NULL) AS folder_id",
        """CASE WHEN coalesce(folder, '') = '' THEN 'no_folder'
                WHEN folder_id IS NULL THEN 'folder_not_found'
                ELSE 'done' END AS status""",
    )
    return salted_join(
        requests, watched_folders, ["user_email"], ["request_id"]
    ).fillna({"status": "unknown_mailbox"})
