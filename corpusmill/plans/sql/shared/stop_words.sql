SELECT entry FROM lexicon WHERE kind = 'stop'
