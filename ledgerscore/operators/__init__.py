"""DataFrame operators: cleaning, ordered histories, features, rules, models and reports."""
