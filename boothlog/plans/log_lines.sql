-- Each line of the log once. real_step leaves out the vote messages of rehearsals.
SELECT l.*, m.step, m.phase,
       CASE WHEN l.operation_label_2 IN ('VOTA', 'GAP') THEN m.step END AS real_step
FROM (SELECT DISTINCT * FROM terminal_log) l
LEFT JOIN ${vote_messages} m ON m.operation = l.operation
