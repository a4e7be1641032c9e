"""Writers of result tables and the persistent current export."""
