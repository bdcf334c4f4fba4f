"""Graph analyses of transfers between addresses and of addresses shared by scams."""
