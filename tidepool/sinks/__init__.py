"""Writers: message-log topics, counter stores, staged cell files."""
