"""What every job builds on: the session, scratch tables, and joins and numbering that withstand hot keys."""
