"""DuckDB SQL equivalents of the queries in ``quaydesk.queries.text``."""

from quaydesk.queries.common_sql import (
    ALL_DOMAINS,
    DEFAULT_DOMAINS,
    FETCHED_MESSAGES,
    ID_PATTERN,
    QUEUE,
    TEMPLATE_REPLY,
    clean_domain_answer,
    clean_entity_answer,
    lookup_row_pos,
)

_QUEUE_WITH_LOOKUP = f"(SELECT *, domain IN {DEFAULT_DOMAINS} AS is_allowed, {lookup_row_pos('found_id')} AS row_pos FROM {QUEUE})"

CLASSIFY_MESSAGES = f"SELECT email_id, domain, domain IN {DEFAULT_DOMAINS} AS is_allowed FROM {FETCHED_MESSAGES}"

EXTRACT_ENTITIES = f"""
    SELECT email_id, found_id AS entity_id,
           CASE WHEN found_id LIKE '% %' THEN 'vessel' WHEN found_id IS NOT NULL THEN 'container' END AS entity_kind,
           list_unique([upper(found) FOR found IN regexp_extract_all(content, {ID_PATTERN})])::INTEGER
               AS candidate_count
    FROM {FETCHED_MESSAGES}
"""

COMPOSE_REPLIES = f"""
    SELECT row_pos, id, count(*) AS email_count, {TEMPLATE_REPLY} AS reply
    FROM {_QUEUE_WITH_LOOKUP} JOIN entities USING (row_pos) WHERE is_allowed GROUP BY ALL
"""

AUTOMATION_TOTALS = f"""
    SELECT count(row_pos) FILTER (is_allowed) AS automated, count(*) - automated AS forwarded FROM {_QUEUE_WITH_LOOKUP}
"""

DOMAIN_BREAKDOWN = (
    f"SELECT domain, count(*) AS email_count FROM {QUEUE} GROUP BY domain"
)

AUTOMATION_BY_DATE_DOMAIN = f"""
    SELECT make_timestamp(epoch_us(fetched_at))::DATE AS date, domain, count(*) AS email_count,
           count(row_pos) FILTER (is_allowed) AS automated,
           count(*) FILTER (NOT is_allowed) AS domain_not_allowed,
           count(*) FILTER (is_allowed AND found_id IS NULL) AS no_entity,
           count(found_id) FILTER (is_allowed AND row_pos IS NULL) AS entity_not_found,
           automated / email_count * 100 AS automation_pct
    FROM {_QUEUE_WITH_LOOKUP} GROUP BY date, domain
"""

AUTOMATION_POTENTIAL_BY_DOMAIN = f"""
    SELECT domain, count(email_id) AS email_count, count(found_id) AS with_entity, count(row_pos) AS matched,
           count(row_pos) / nullif(email_count, 0) * 100 AS automation_pct
    FROM (SELECT unnest({ALL_DOMAINS}) AS domain) LEFT JOIN {_QUEUE_WITH_LOOKUP} USING (domain) GROUP BY domain
"""

RULE_MODEL_AGREEMENT = f"""
    SELECT domain AS rule_domain, {clean_domain_answer()} AS model_domain, count(*) AS email_count,
           count(*) FILTER (upper(found_id) IS NOT DISTINCT FROM upper({clean_entity_answer()})) AS same_entity
    FROM {FETCHED_MESSAGES} JOIN model_answers USING (email_id) GROUP BY ALL
"""
