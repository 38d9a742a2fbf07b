SELECT school_id, active_children, dropped_children FROM child_counts
