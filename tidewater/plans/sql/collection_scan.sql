-- Every employee document with all fields.
SELECT _id, first_name, last_name, age, position, extra FROM employees
