-- uses: open_positions
SELECT * FROM employees UNION ALL SELECT * FROM open_positions
