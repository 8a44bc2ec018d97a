SELECT * EXCLUDE (patch, wins) FROM ${champions_by_role} WHERE rank <= 2
