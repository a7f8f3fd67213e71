-- uses: event_links
-- Every node that an account reaches, labelled with the least such account.
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT DISTINCT a.node AS source, b.node AS target
    FROM event_links a JOIN event_links b USING (event_id)
), reached (account, node) AS (
    SELECT DISTINCT source[9:], source FROM edges WHERE starts_with(source, 'account:')
    UNION
    SELECT min(account), target FROM reached JOIN edges ON source = node GROUP BY target
)
SELECT
    *,
    count(*) FILTER (starts_with(node, 'account:')) OVER same_person AS account_count,
    count(*) FILTER (starts_with(node, 'email:')) OVER same_person AS email_count,
    count(*) FILTER (starts_with(node, 'device:')) OVER same_person AS device_count
FROM (SELECT node, min(account) AS identity_id FROM reached GROUP BY node)
WINDOW same_person AS (PARTITION BY identity_id)
