-- The log with the garbled accents of the announcements and of the opening and closing restored.
SELECT * REPLACE (
    replace(replace(replace(operation, 'Ã§', 'ç'), 'Ã£', 'ã'), 'Ã' || chr(173), 'í') AS operation)
FROM terminal_log
