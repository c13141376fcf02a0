-- Documents added, removed or changed between the target and the snapshot.
SELECT * FROM (
  SELECT coalesce(e._id, s._id) AS _id,
         CASE WHEN s._id IS NULL THEN 'added' WHEN e._id IS NULL THEN 'removed'
              WHEN e.position IS DISTINCT FROM s.position THEN 'changed' END AS change,
         s.position AS old_position, e.position AS new_position
  FROM employees e FULL JOIN employee_sink s ON e._id = s._id)
WHERE change IS NOT NULL
