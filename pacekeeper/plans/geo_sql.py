"""DuckDB SQL equivalents of the geographic jobs."""

from pacekeeper.plans.common_sql import IN_MONTH_TO_DATE
from pacekeeper.plans.throttles_sql import (
    BIRTH_DATES,
    CURRENT_THROTTLES,
    THROTTLE_PROPOSALS,
)

_WHITESPACE_PATTERN = r"[\s\v\p{Z}\x{85}]"

# Defines two CTEs: ``tokens`` (tokens of all lists) and ``codes`` (tokens of valid lists only).
WITH_TOKENS = rf"""
WITH RECURSIVE tokens AS (
    SELECT list_id, campaign, (place - 1)::INTEGER AS pos,
           regexp_replace(piece, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS token,
           CASE WHEN regexp_full_match(token, '\p{{Nd}}{{5}}') THEN 'zip'
                WHEN regexp_full_match(token, '\p{{L}}{{2}}') THEN 'state' ELSE 'invalid'
           END AS kind
    FROM (
        SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (SELECT list_id, campaign, string_split(coalesce(raw, ''), ',') AS pieces
              FROM geo_lists)
    )
),
codes AS (
    SELECT * FROM tokens WHERE list_id NOT IN (SELECT list_id FROM tokens WHERE kind = 'invalid')
)"""

_WITH_MATCHES = f"""{WITH_TOKENS},
selections AS (
    SELECT DISTINCT token, member_id
    FROM (SELECT DISTINCT token FROM tokens WHERE kind <> 'invalid')
    JOIN audience ON contains(city_state_zip, ', ' || token)
),
matches AS (SELECT DISTINCT list_id, campaign, member_id FROM codes JOIN selections USING (token)),
targeted AS (SELECT DISTINCT campaign FROM codes WHERE campaign IS NOT NULL),
areas AS (SELECT DISTINCT campaign, member_id, true AS inside FROM matches)"""

_WITH_LINKS = f"""{WITH_TOKENS},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY list_id) AS size
    FROM (SELECT DISTINCT list_id, token FROM codes)
),
links AS (
    SELECT a.list_id AS list_a, b.list_id AS list_b, count(*) AS shared_tokens,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.token = b.token AND a.list_id < b.list_id
    GROUP BY a.list_id, b.list_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)"""

_RULE_EXPR = """'(
        (
               ContainsAny(
                       PatientAnswer("Contact.CityStateZip"),
                               ", ' || string_agg(token, '|
                               , ' ORDER BY pos) || '",
                       "|"
               )
        )
)'"""

GEO_RULES = (
    f"{WITH_TOKENS} SELECT list_id, {_RULE_EXPR} AS rule FROM codes GROUP BY list_id"
)

GEO_RULES_EXPORT = f"""
SELECT *, 'format_zip_for_config_202402150800' AS run_name FROM ({GEO_RULES})
"""

GEO_REJECTS = f"""{WITH_TOKENS}
SELECT list_id, pos, token,
       'Error: ''' || token || ''' is not a valid 5-digit zip code or 2-letter state abbreviation.'
           AS message
FROM tokens WHERE kind = 'invalid' QUALIFY pos = min(pos) OVER (PARTITION BY list_id)
"""

GEO_AUDIENCE_MATCH = f"{_WITH_MATCHES} SELECT list_id, member_id FROM matches"

GEO_TOKEN_AUDIT = f"""{_WITH_MATCHES}
SELECT list_id, pos, token, kind, pos > min(pos) OVER (PARTITION BY list_id, token) AS is_repeat,
       CASE WHEN kind <> 'invalid'
            THEN (SELECT count(*) FROM selections s WHERE s.token = tokens.token) END AS members
FROM tokens
"""

GEO_LIST_REACH = f"""{_WITH_MATCHES}
SELECT *, members / nullif((SELECT count(DISTINCT member_id) FROM audience), 0) AS audience_share
FROM (
    SELECT list_id, count(DISTINCT token) AS tokens, count(DISTINCT member_id) AS members
    FROM codes LEFT JOIN selections USING (token) GROUP BY list_id
)
"""

MEMBER_TARGETING_LOAD = f"""{_WITH_MATCHES}
SELECT member_id, count(DISTINCT list_id) AS lists, count(DISTINCT campaign) AS campaigns
FROM (SELECT DISTINCT member_id FROM audience) LEFT JOIN matches USING (member_id) GROUP BY ALL
"""

OUT_OF_AREA_DELIVERY = f"""{_WITH_MATCHES}
SELECT campaign, count(*) FILTER (verdict = 'inside') AS inside_sessions,
       count(*) FILTER (verdict = 'outside') AS outside_sessions,
       count(*) FILTER (verdict = 'unknown') AS unknown_sessions
FROM targeted LEFT JOIN (
    SELECT campaign, CASE WHEN bool_or(inside) THEN 'inside'
                          WHEN bool_or(located) THEN 'outside' ELSE 'unknown' END AS verdict
    FROM campaign_hits LEFT JOIN areas USING (campaign, member_id)
    LEFT JOIN (SELECT DISTINCT member_id, true AS located FROM audience
               WHERE city_state_zip IS NOT NULL) USING (member_id)
    WHERE session_key IS NOT NULL GROUP BY campaign, session_key
) USING (campaign)
GROUP BY campaign
"""

ELIGIBLE_AUDIENCE = f"""{_WITH_MATCHES}
SELECT campaign, threshold, count(member_id) AS area_members,
       count(*) FILTER (eligible) AS eligible_members,
       count(*) FILTER (eligible AND reached IS NULL) AS unreached_members
FROM (
    SELECT campaign, member_id, reached, coalesce(highest, 0) AS threshold,
           DATE '2024-02-15' - born AS age, age >= 0 AND age % 100 >= threshold AS eligible
    FROM targeted
    LEFT JOIN (SELECT campaign, max(datediff_value) AS highest FROM ({CURRENT_THROTTLES})
               GROUP BY campaign) USING (campaign)
    LEFT JOIN areas USING (campaign)
    LEFT JOIN {BIRTH_DATES} USING (member_id)
    LEFT JOIN (SELECT DISTINCT campaign, member_id, true AS reached FROM campaign_hits
               WHERE {IN_MONTH_TO_DATE}) USING (campaign, member_id)
)
GROUP BY ALL
"""

GEO_LIST_COVER = f"""{_WITH_MATCHES},
picks AS (
    SELECT 0 AS pick_no, []::BIGINT[] AS chosen, 0::BIGINT AS new_members
    UNION ALL
    SELECT * FROM (
        SELECT pick_no + 1, list_append(chosen, list_id), count(*) AS gain
        FROM picks, matches
        WHERE pick_no < 10 AND member_id NOT IN (
            SELECT member_id FROM matches WHERE list_id IN (SELECT unnest(chosen) FROM picks))
        GROUP BY pick_no, chosen, list_id ORDER BY gain DESC, list_id LIMIT 1
    )
)
SELECT pick_no, chosen[-1] AS list_id, new_members,
       sum(new_members) OVER (ORDER BY pick_no)::BIGINT AS covered_members
FROM picks WHERE pick_no > 0
"""

GEO_SIMILAR_LISTS = f"{_WITH_LINKS} SELECT * FROM links"

GEO_LIST_FAMILIES = f"""{_WITH_LINKS},
relatives AS (
    SELECT DISTINCT list_id, list_id AS kin FROM codes
    UNION
    SELECT list_id, b FROM relatives
    JOIN (SELECT list_a, list_b FROM links UNION ALL SELECT list_b, list_a FROM links) l(a, b)
      ON a = kin
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT list_id, min(kin) AS family_id FROM relatives GROUP BY list_id)
"""

GEO_AREA_WIDENING = f"""{_WITH_MATCHES},
own_zips AS (SELECT DISTINCT campaign, token FROM codes WHERE regexp_full_match(token, '[0-9]+')),
needs AS (
    SELECT campaign, count(member_id) AS area_members,
           area_members * (100 - mildest) / 100 AS needed_members
    FROM (
        SELECT campaign, max(raw_proposal) AS mildest FROM ({THROTTLE_PROPOSALS})
        WHERE raw_proposal < 0 AND isfinite(raw_proposal) GROUP BY campaign
    ) LEFT JOIN areas USING (campaign)
    WHERE campaign IN (SELECT campaign FROM own_zips) GROUP BY campaign, mildest
),
outsiders AS (
    SELECT * FROM (
        SELECT DISTINCT campaign, member_id, zip
        FROM needs, audience, unnest(regexp_extract_all(city_state_zip, ', ([0-9]{{5}})', 1)) z(zip)
    ) ANTI JOIN areas USING (campaign, member_id)
),
turns AS (
    SELECT campaign, zip,
           row_number() OVER (PARTITION BY campaign ORDER BY min(abs(zip::INT - token::INT)), zip)
               AS turn
    FROM (SELECT DISTINCT campaign, zip FROM outsiders) JOIN own_zips USING (campaign)
    GROUP BY campaign, zip
),
arrivals AS (
    SELECT campaign, member_id, min(turn) AS turn
    FROM outsiders JOIN turns USING (campaign, zip) GROUP BY ALL
),
added AS (
    SELECT campaign, zip, turn FROM turns t JOIN needs USING (campaign)
    WHERE needed_members > area_members
        + (SELECT count(*) FROM arrivals a WHERE a.campaign = t.campaign AND a.turn < t.turn)
),
widened AS (
    SELECT campaign, {_RULE_EXPR} AS rule
    FROM (SELECT campaign, token, (0, token) AS pos FROM codes
          UNION SELECT campaign, zip, (turn, zip) FROM added)
    GROUP BY campaign
)
SELECT n.*, (SELECT count(*) FROM added a WHERE a.campaign = n.campaign) AS added_zips,
       area_members + (SELECT count(*) FROM arrivals a JOIN added USING (campaign, turn)
                       WHERE a.campaign = n.campaign) AS widened_members,
       rule
FROM needs n JOIN widened USING (campaign)
"""
