SELECT patch FROM ${patch_match_counts} WHERE is_current
