WITH RECURSIVE walk(category_id, category_name, depth, root_id, path) AS (
    SELECT category_id, category_name, 1, category_id, category_name FROM category_tree WHERE parent_category_id IS NULL
    UNION ALL
    SELECT c.category_id, c.category_name, w.depth + 1, w.root_id, w.path || ' > ' || c.category_name
    FROM category_tree c JOIN walk w ON c.parent_category_id = w.category_id
    WHERE w.depth < 100
)
SELECT category_id, category_name, CAST(depth AS INTEGER) AS depth, root_id, path FROM walk
