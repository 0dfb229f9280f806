"""Named queries over a data folder, and the reference SQL that checks them."""
