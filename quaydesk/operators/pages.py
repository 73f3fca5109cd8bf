"""Parsing and validation of the mail service's paginated responses.

A page is *readable* if it is a complete JSON object with a ``value`` array, whose elements are its *items*.
An item is *well-formed* if it is an object with an ID and a valid timestamp.

An export may contain duplicate pages. Deduplication runs only after the JSON has been projected to the columns
that a job needs, so it never shuffles whole pages.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaydesk.functions.payloads import (
    MESSAGE_FIELDS,
    extract_message_fields,
    parse_item,
    parse_page,
)
from quaydesk.functions.times import received_utc, split_iso_timestamp
from quaydesk.operators.keyed import first_per_key

ITEM_KEY = ["page_id", "item_pos"]

# A listing is the set of pages for one folder and run date. LISTING_ORDER is the delivery order of its items.
LISTING = ["run_date", "folder_id"]
LISTING_ORDER = ("page_no", "page_id", "item_pos")

# Sentinel ``item_pos`` for the placeholder entry of a page without items.
WHOLE_PAGE = -1

# Listings are aggregated in chunks of this many pages. Page numbers have 31 bits, so this bounds both
# the pages per chunk and the chunks per listing.
PAGES_PER_STRETCH = 65_536


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one entry per item, with a placeholder entry for each page without items.

    Entries have the page's columns, its ``readable`` and ``linked`` flags, ``item_pos`` and the message
    fields. Invalid entries have a rejection ``reason`` and retain their ``raw_json``.
    """
    page_columns = pages.drop("page_json").columns
    page_reason = "CASE WHEN page IS NULL THEN 'bad_json' WHEN page.is_error THEN 'service_error' END"
    # Parse items before exploding them, so predicate pushdown cannot cause them to be parsed again.
    parsed_items = F.transform(
        "page.items",
        lambda item: F.struct(item.alias("json"), parse_item(item).alias("parsed")),
    )
    items = (
        _parse_pages(pages)
        .select(
            *page_columns,
            parsed_items.alias("items"),
            F.expr("page.items IS NOT NULL AS readable"),
            "page.linked",
            F.expr(f"{page_reason} AS page_reason"),
            F.expr(f"nvl2({page_reason}, page_json, NULL) AS page_json"),
        )
        .selectExpr("* EXCEPT (items)", "posexplode_outer(items) AS (item_pos, item)")
    )
    rejection_reason = """
        CASE WHEN item_pos IS NULL THEN page_reason
             WHEN item.parsed IS NULL THEN 'not_an_object'
             WHEN coalesce(email_id, '') = '' THEN 'missing_id'
             WHEN coalesce(received_text, '') = '' THEN 'missing_time'
             WHEN full_received_datetime IS NULL THEN 'bad_time' END
    """
    return (
        items.withColumns(
            extract_message_fields(F.col("item.json"), F.col("item.parsed"))
        )
        .withColumn("full_received_datetime", received_utc(F.col("received_text")))
        .withColumn("reason", F.expr(rejection_reason))
        .selectExpr(
            *page_columns,
            "readable",
            "linked",
            f"coalesce(item_pos, {WHOLE_PAGE}) AS item_pos",
            *MESSAGE_FIELDS,
            "full_received_datetime",
            "reason",
            """CASE WHEN item_pos IS NULL THEN page_json
                    WHEN reason IS NOT NULL THEN coalesce(to_json(try_parse_json(item.json)), item.json, 'null')
               END AS raw_json""",
        )
    )


def well_formed(entries: DataFrame) -> DataFrame:
    """Return the valid item entries, which can be loaded."""
    return entries.filter(f"item_pos != {WHOLE_PAGE} AND reason IS NULL")


def get_delivered_messages(entries: DataFrame) -> DataFrame:
    """Return the deduplicated items, including malformed ones, with their fields as delivered."""
    items = entries.filter(f"item_pos != {WHOLE_PAGE}")
    return _deduplicate_entries(
        items.select(*ITEM_KEY, "run_date", "folder_id", *MESSAGE_FIELDS)
    )


def reject_bad_messages(entries: DataFrame) -> DataFrame:
    """Return the deduplicated invalid pages and malformed items, with their rejection reason and export position."""
    rejected = entries.filter("reason IS NOT NULL")
    return _deduplicate_entries(
        rejected.select(
            *ITEM_KEY, "run_date", "folder_id", "email_id", "reason", "raw_json"
        )
    )


def flatten_messages(entries: DataFrame) -> DataFrame:
    """Return the well-formed entries with the remaining message table columns added."""
    received_date, received_time = split_iso_timestamp("received_text")
    return well_formed(entries).withColumns(
        {
            "received_date": received_date,
            "received_time": received_time,
            "loaded_on": F.col("run_date"),
        }
    )


def count_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Count distinct pages, unreadable pages, fetched items and rejected items, grouped by ``keys``."""
    return (
        entries.selectExpr(
            *keys, *ITEM_KEY, "readable", "reason IS NOT NULL AS rejected"
        )
        .distinct()
        .groupBy(*keys)
        .agg(
            F.expr(f"count_if(item_pos IN (0, {WHOLE_PAGE})) AS page_count"),
            F.expr("count_if(NOT readable) AS unreadable_pages"),
            F.expr(f"count_if(item_pos != {WHOLE_PAGE}) AS fetched_items"),
            F.expr(
                f"count_if(item_pos != {WHOLE_PAGE} AND rejected) AS rejected_items"
            ),
        )
    )


def find_listing_ends(entries: DataFrame, expected_listings: DataFrame) -> DataFrame:
    """Return ``last_page_no`` for each expected listing, or its first ``missing_page_no`` if it is incomplete.

    A valid page without items counts as present here. A listing with no pages is reported as missing page 0.
    """
    pages = _filter_valid_pages(entries).selectExpr(
        *LISTING, "page_no", "struct(page_id, linked) AS page"
    )
    steps = _build_pagination_steps(
        pages.unionByName(expected_listings.select(*LISTING), allowMissingColumns=True)
    )
    return (
        steps.groupBy(*LISTING)
        .agg(F.min("stop").alias("stop"))
        .selectExpr(
            *LISTING,
            "int(if(stop.is_complete, stop.page_no, NULL)) AS last_page_no",
            "int(if(stop.is_complete, NULL, stop.page_no)) AS missing_page_no",
        )
    )


def get_latest_valid_pages(entries: DataFrame) -> DataFrame:
    """Return the ``page_id`` of the latest valid fetch attempt for each listing and page number."""
    return (
        _filter_valid_pages(entries)
        .groupBy(*LISTING, "page_no")
        .agg(F.max("page_id").alias("page_id"))
    )


def check_listing_completeness(pages: DataFrame) -> DataFrame:
    """Check each listing's completeness by following it from page 0 until a page has no next link or is not readable."""
    page_expr = "nvl2(page.items, struct(page_id, size(page.items) AS items, page.linked), NULL) AS page"
    steps = _build_pagination_steps(
        _parse_pages(pages).selectExpr(*LISTING, "page_no", page_expr)
    ).selectExpr("*", f"page_no div {PAGES_PER_STRETCH} AS stretch", "page.items")
    return _aggregate_until_stop(
        _aggregate_until_stop(steps, [*LISTING, "stretch"]), LISTING
    ).selectExpr(
        *LISTING,
        "stop.is_complete",
        "int(if(stop.is_complete, NULL, stop.page_no)) AS missing_page_no",
        "stop.page_no + int(stop.is_complete) AS pages_reached",
        "coalesce(items, 0) AS items_reached",
    )


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries from repeated pages by ``ITEM_KEY``, without comparing their content."""
    return first_per_key(entries, ITEM_KEY, ["page_id"])


def _filter_valid_pages(entries: DataFrame) -> DataFrame:
    return entries.filter(f"item_pos = 0 OR item_pos = {WHOLE_PAGE} AND reason IS NULL")


def _build_pagination_steps(pages: DataFrame) -> DataFrame:
    """Return one row per present or expected page number in a listing, with its latest ``page`` and a ``stop`` marker.

    Page 0 is always expected, as is the successor of any page with a next link. Pagination stops at the lowest
    page number that is expected but missing, or present without a next link, so no page-by-page loop is needed.
    """
    candidates_expr = "stack(3, bigint(page_no), page, if(page.linked, page_no + 1L, 0), NULL, 0L, NULL) AS (page_no, page)"
    return (
        pages.selectExpr(*LISTING, candidates_expr)
        .filter("page_no >= 0")
        .groupBy(*LISTING, "page_no")
        .agg(F.max("page").alias("page"))
        .selectExpr(
            "*",
            "if(page.linked, NULL, struct(page_no, page IS NOT NULL AS is_complete)) AS stop",
        )
    )


def _aggregate_until_stop(steps: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate each group's steps into one row with its first ``stop`` and the item count through that page."""
    return (
        steps.withColumn("stop", F.min("stop").over(Window.partitionBy(*keys)))
        .filter("stop IS NULL OR page_no <= stop.page_no")
        .groupBy(*keys, "stop")
        .agg(F.min("page_no").alias("page_no"), F.sum("items").alias("items"))
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    return pages.withColumn("page", parse_page(F.col("page_json")))
