SELECT * FROM ${merge_processed_ids}
