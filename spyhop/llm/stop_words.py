"""Stop word lists. A text's stop word ratio distinguishes prose from lists, labels and keywords."""

# The most common articles, pronouns, prepositions, conjunctions and auxiliaries of each language.
STOP_WORDS_BY_LANGUAGE = {
    "de": """aber als am an auch auf aus bei bis das dass dem den der des die doch durch ein eine einem einen einer er
        es für hat hatte ich ihr im in ist kann mit nach nicht noch nur oder sein sich sie sind so über um und vom von
        vor war was wenn werden wie wir wird wurde zu zum zur""",
    "en": """a about after all also an and are as at be because been before but by can could did do for from had has
        have he her his i if in into is it its may more most my no not of on one only or other our out over she so
        some such than that the their them then there these they this those to up was we were what when where which
        while who will with would you your""",
    "es": """a al como con cuando de del desde el ella en entre era es esta este fue ha hay la las le lo los más me mi
        muy no nos o para pero por porque que se ser si sin sobre son su sus también todo un una y ya yo""",
    "fr": """à au aux avec ce ces cette comme dans de des du elle en est et été être il ils je la le les leur lui mais
        ne nous on ont ou où par pas plus pour que qui sa sans se ses si son sont sur tout un une vous y""",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
