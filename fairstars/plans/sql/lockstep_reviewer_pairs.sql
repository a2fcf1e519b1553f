SELECT user_a, user_b, n_products FROM lockstep_pairs
