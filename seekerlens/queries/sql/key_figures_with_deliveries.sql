-- uses: raw_events=log_and_unseen_deliveries key_figures
FROM key_figures
