SELECT e.child_id, e.section_id, bool_or(coalesce(e.is_active, false)) AS is_active
FROM enr_e e JOIN ch_e k ON e.child_id = k.child_id AND k.is_removed IS FALSE
JOIN sec_e x ON e.section_id = x.section_id AND x.is_removed IS FALSE
WHERE e.is_removed IS FALSE
GROUP BY ALL
