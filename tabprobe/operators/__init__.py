"""DataFrame-to-DataFrame operators: statistics, rules and score, text columns,
relations, cleaning, repair, type inference and table profiles."""
