-- uses: identity_members
SELECT node[9:] AS customer_id, * EXCLUDE (node)
FROM identity_members
WHERE starts_with(node, 'account:')
