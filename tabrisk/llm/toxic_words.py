"""Words that a grammar of abuse starts from, in English, German, French and Spanish."""

INSULTS = """
idiot moron imbecile stupid dumb fool loser scum trash garbage filth vermin worthless pathetic disgusting clown coward parasite bastard
idioten dumm dummkopf trottel depp abschaum versager widerlich wertlos feigling ungeziefer schwachkopf
imbécile crétin stupide débile ordure racaille minable dégoûtant lâche vermine abruti
idiota imbécil estúpido estúpida basura escoria inútil asqueroso asquerosa cobarde payaso
""".split()

THREATS = """
kill hurt destroy punch strangle stab shoot beat burn hunt
töten umbringen schlagen erschießen verprügeln vernichten
tuer frapper détruire étrangler brûler tabasser
matar golpear destruir estrangular quemar apuñalar
""".split()

TARGETS = """
you your yourself he him she her they them these those people
du dich dir dein deine ihr euch sie ihn ihm diese leute
tu toi ton ta vous votre ils elles eux lui ces gens
tú ti usted ustedes vosotros ellos ellas él ella esos esas gente
""".split()

NEGATIONS = """
not no never nobody without isn aren wasn don doesn didn won wouldn
nicht kein keine keinen nie niemals niemand ohne
pas jamais aucun aucune sans
nunca jamás ningún ninguna sin
""".split()

REPORTS = """
said says called wrote writes claimed reported quoted quote alleged according
sagte sagt nannte schrieb behauptete angeblich laut zitat
dit disait écrit appelé selon prétend citation
dijo dice escribió llamó según afirma cita
""".split()
