SELECT * FROM ${sort_mart}
