SELECT employee_id, 'year' AS period, salary::BIGINT + bonus AS total_pay FROM employees
