SELECT path AS member, content FROM messages
