"""Writers: the averages table, per-window text files and the message log."""
