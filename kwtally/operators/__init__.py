"""Table operators: tokenizing, matching, counting, ranking and profiles."""
