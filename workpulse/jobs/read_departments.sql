-- The department dimension as id and display name.
SELECT id, name AS department_name FROM departments
