WITH members AS (
    SELECT conv_id, turns, unnest(range(len(turns) + 1)) AS depth FROM turn_lists
), nodes AS MATERIALIZED (
    SELECT turns[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           string_agg(conv_id, ',' ORDER BY conv_id) FILTER (len(turns) = depth) AS ends
    FROM members GROUP BY ALL
), parents AS MATERIALIZED (
    SELECT node.*, count(child.depth) AS n_children
    FROM nodes node LEFT JOIN nodes child
        ON child.depth = node.depth + 1 AND child.prefix[:child.depth - 1] = node.prefix
    GROUP BY ALL
), subtrees AS (
    SELECT prefix[:above] AS top, count(*) FILTER (n_children = 0) AS n_leaves,
           sum((n_convs - 1) * coalesce(strlen(prefix[depth].text), 0))::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS above FROM parents) GROUP BY top
)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, n_children,
       n_leaves, saved_tokens, sha256(coalesce(node.ends, '')) AS ends_sha256
FROM parents node
JOIN subtrees ON top = node.prefix
LEFT JOIN nodes parent
    ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[:node.depth - 1]
