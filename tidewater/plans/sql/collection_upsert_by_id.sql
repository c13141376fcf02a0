-- Target collection after merging employee positions by _id.
SELECT coalesce(e._id, s._id) AS _id,
       CASE WHEN e._id IS NULL THEN s.position ELSE e.position END AS position,
       CASE WHEN e._id IS NULL THEN 'kept' WHEN s._id IS NULL THEN 'inserted'
            WHEN e.position IS NOT DISTINCT FROM s.position THEN 'unchanged'
            ELSE 'replaced' END AS action
FROM employees e FULL JOIN employee_sink s ON e._id = s._id
