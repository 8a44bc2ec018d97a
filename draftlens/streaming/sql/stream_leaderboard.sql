SELECT * FROM ${top_champions_per_role}
