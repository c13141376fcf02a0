-- Employees whose _id the target collection already holds.
SELECT e._id, e.position AS new_position, s.position AS old_position,
       e.position IS NOT DISTINCT FROM s.position AS same
FROM employees e JOIN employee_sink s ON e._id = s._id
