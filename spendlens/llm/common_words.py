"""Common words and beginnings of words, the most common first."""

COMMON = """
that with this from have your they return will comp their were cont more would about which them import time there like when some part been over stat what work
said just into const inter public other than could also back only then know class year comm people first function look under need want where self every even
hand should after call make long through down static void think again most requ because cons right else prov true inst name start play before well these incl
data good much value trans result type very produ read form case spec does here null user being dist pres such years serv made list char many differ find
point used still while help head person false show same gener real stud test follow take those around going line life using found string each last between
pass exper number final never high best sign child world turn really happ didn something cour both open come must different system cent private great feel
home includ little place fact thought care might amer state size without poss expect second next another post word seem contin three partic mark break things
file lead small always order left away struct process support oper build week book quest friend field against keep rest term since hard local direct sure
current information better stand check conf coun tell allow consider team sing object free proble during expl develop event business prof commun thing power
talk called came belie until room family program hist love effect method game school took light later enough went though group mean cond given rece side
product param prote month appe face less give kind count stop gover error night water house already interest appro throw prom request pack present organ orig
full assert level body main super days done view john perform model create told text port door asked report chang along change ever mind important writ eyes
desc success array following four disc move license once grow conne walk init prob able course doesn default service within incre understand looked christ
record univers hold table offer govern techn prim fore polit times dans anything sever least cost children path element wait money custom having moment large
either short project including making someone company nothing item young women looking health mult land supp mill doing toget certain together american ident
parent possible knew exist actually seen control respon often past reason wanted dest design sound plan base says invest available para meet known experience
sent others soft market pour across print black complet single code bool area require problem config account target getting himself wasn block york become
access working func girl above version example context space felt offic started front almost trad input camp half cover diff social stre based range learn
means particular source story begin position special pract close several makes options anal page distribut food whole turned response university results
represent everything behind creat match situ window message human early quick country trying live press specific fall general names ener address answ film
strong bring united woman describ city index action however question individ comb major include idea required heart content hands mass probably watch cult
mother government link near values java white conc stay clear copy provide words pick vari believe total inte respect como began sort relations father today
whether death miss node color crit dark larg elect needs matter rather taken deal period export author remember redu focus character individual needed style
became dire document visit phys brit employ impro online germ friends plus depend entire refer aust common pull season invol prop hours hope property write
personal foot research instance held members fire history discuss espec taking services indust expected wurde among sugg pain five fund treat heard determ
sense months everyone clos wonder material gave suggest europe soon energy easy ground inside status music host comes future compet voice load command quite
claim teach previous site accept exact pretty image terms search couldn minutes grand original coll wall vers della track associ suff inde attack series
instead coming global necess leave deep outside states wrong catch http option enjoy amount respons intern myself sens students points cannot length double
estab bound clean simple seemed caus educ cell beaut limit date national community econom below august further comput none anyone task writing lost south
perfect package infl building saying network similar living continue hair dead boolean client step pers round upon resource valid phot town webs except
initial fail benef signific contact relationship simply russ longer profess works difficult west video decl imag forward pict subject running output paper
eine jour itself million language tried compl activ provided created sich compon uint label received road study tour added lower themselves cross echo device
games role late sold entre likely paul tool famil draw events software hear yourself liter separ title slow north seems morning observ fight cred april office
third update especially kill compan auto band song king quality opportun wouldn feet defined review princip perm express indic september products media send
speak mich share development fast particip viol frame qual toward milit march various park normal phone moved store price card party percent training fuck
complete details regard recogn exam introdu surpr contr features thinking worked immedi extra section june gone stri arch conv london questions played natural
news chall attempt written blood happened cause william brought display finally returned hers effort histor arriv favor handle force wife capt sleep issue
member await jack english appear couple ship usually ready vill grad loss phil buff filename conditions weight higher rate accom ways lock avec takes november
austral america political maybe floor concern shows answer ball quickly somet issues player parents popular mode mention regular performance july website
worth correspon british alone ones david problems column relig region built install approach fine talking changes mart protected rele https stream engine
avoid terr rock environment prec cases offset rais util feature club former rights decided ment stru attention ital integr achie stra types comment addition
considered october travel rober playing execut kids financ kept reach passed behav experi shall star weeks serious roll register module applic cook save empty
autom happy sizeof situation lives feeling risk january recomm potential complex whose modern sett condition changed rich included sometimes drink quant
please exactly allowed beautiful looks chance wrote failed prior hundred mess anim structure actual franc flow stuff args album circ correct lines completely
tree japan location equip memory nature gets purch herself police skin influ mount wood according namespace published industry choice standard knowledge frank
books james companies vict repl sche happen implement fear touch cast consist distributed career unique france febru died width straight nach stood goes till
satisf reading additional bill production population necessary trust shown announ classname calcul entry items security contribut improve systems policy
screen opened december email info float switch assum groups french president definit thom followed throws fair interface speed extends proper driv center
middle choose stad application models dream contract thous direction drive continu alex gold prep origin areas safe professional temper unit format comfort
meant active note neigh blue reached closed frequ independ easily county china fields towards staff station impact directly sant progress parts plant absolut
guess cool mouth height board hour server players construct shop connection difference priv wish prem dies average named decision george solution multiple
learning secret nice join elements emer shot platform dress official discover affect related spect bank cele fill gives sudd spent operation inform perhaps
surv concl giving released practice graph increase figure glass cold copyright streng occur measure argument moving prefer breath physical positive depart
remove meeting parameters involved prevent beyond sudden truth provides session convers continued protect distance sequ wide select pattern green waiting
immediately february edge mais education associated poor auch files leading obtain onto born street maint recent described beginning huge aren ensure
management background excl stopped thread stage although eight description surface international charg collection users obvious century article commit michael
mort paris administr military throughout impl unsigned mary threat court currently shit buffer sont letter href lack properties random brother piece
technology transform voor filter includes wind ability numer goal slight numbers receive root india summer methods places capital evidence german functions
counter arms feed acqu apply husband killed earlier setting financial nearly machine symbol robert walked release starting parameter reference aware demand
notice component analysis effective legal located scale wants deliver sister culture whatever designed repe mont charge insp customers daughter east opin seek
push burn opportunity query mist medical student altern returns theory reported meaning offers templ picture async stock internal demon laugh ideas candid
campaign countries expression england certainly connect android oppos firm brand cert amaz pulled resources agreed treatment train spirit broad shape meas
exception interesting useful bottom otherwise agree significant channel enter contains nation rules quiet thus compos fully christian reve collect celebr paid
recently heavy rule console fort washington interview mask concept selected race steps birth constant knows pair peter finished master twenty fell central
allows stories baby einer movie hous learned transfer commer hadn estim danger distribution token epis assist purpose strugg shoot loved click reserv spread
miles successful growth church crow blog computer multi canada thomas larger compar drop republic dise effects girls uses warm follows whom wild sell lean
served characters zero kitchen restr college fresh shift specified params degree levels league therefore behavior undefined appeared google credit habit
society encour paint cong developed images font lord transport extrem doubt chair trade nicht parte caught doll harm guys california movement statement seeing
haven primary civil button lived watching skills scient agre tend ahead jose leaving consum activities sales spot manufact driver definitely spend
particularly hell pool clearly fixed challeng standing mechan durch dell raised weak scene earth strength remain customer interested coff farm activity rout
richard married offered construction earn brain european saint river sitting understanding plans older pressure peace shut highly unless core clim callback
charles shared village restaur organiz werden basis smile scen accur jesus calls basic settings foundation weap radio helped jump tick growing increasing sets
advant reasons supposed delete limited greater surround telev equal israel caption exerc damage evalu norm adult hospital recommend aspect football luck sein
corner appropri tele prison rank existing trip define heat convert exists tempor arguments supported francis coord achieve jahr alla holding fing economic
showed battle favorite safety australia destroy organization seven flag carl doctor variety mine describe science investig demonstr objects louis comme
presence detect chinese classes expand smith pages jean sund download stress compared indian roku established generally removed becomes hall watched gather
produced border script actions filled predict warran powerful lose daily ring arrived proced henry flags families brief creating clients amazing sind covered
sand murder bright trav attribute placed attract parse belong calling iter evening honest director solid worse experiment happens patients rend anti forces
phase template managed appoint stick suddenly insurance tamb missing thick trump operations deux reality teams cloud department requires writer occup
eventually math conserv sexual costs forms tight partner thank guard emot individuals optim factor smaller contain announced democr flat unter species este
mission journal einem projects serve opening programs tools bath coffee alloc ended manager leader traditional materials produce storage marketing mentioned
union negative easier novel carry broken trees route listen equipment matrix conversation minute forget telling independent hash generated psych entr assume
matt solutions faith digital excell carried slowly owner gest proof liber vert district realized render interpret slightly studies benefits asking martin
vector forced strategy neck sweet temp foreign maximum seconds stack raise soul concent stone transl sounds helps carol critical seat upper explain dont
approxim grab sources germany rain truly joined spoke walking nodded sample artist responsible caused theme hung spin latest hurt rent sites obtained
completed sorry schools incor commercial opinion javax connected adjust planning fant thoughts apart trou appreci christmas score neighbor configuration
strateg workers charl hill mostly finish stars inner ther smart council gradu chem instr sobre spring advice increased finding layer selection polic database
byte providing metal georg establish chapter principal remains definition attr signal volume cache wird election overall editor cart camera errors bern auth
apparent presented remained despite mobile labor expert flex profession applied bytes trouble keeping kick corresponding library json comments award bought
extremely minor island scott largest container temperature reduce nullptr dating chain determine wear appropriate goals hate zijn implied mond prove traff
intr dropped werd separate hotel imagine africa fucking picked bott failure purchase bird sunday consult header association sight profile female stret patient
majority believed oder sequence pieces absolutely philip devel electric healthy extern coach exit shoulder jobs sale determined anyway records corpor intellig
driving marriage willing micro lift architect prin runs texas army dinner fingers advantage variable medic male circum internet loop pred consequ balance gift
drug cash highest performed closer becoming prepar vote impress employees einen smooth snow purs microsoft income operator equival password hidden split
square audience sick horse benefit corre guarante explained flor reports citiz decide domain reflect minimum legs smiled pure essential observed rates worry
relative shook advert batter signed prepared supply trail fish units category override influence adapt vision thousand disease challenge motion whis leaders
colon suit views appears leaves mental decor vent boys agent iron components tests assess friday weather japanese relax russian excellent showing daniel grew
yield strict vehicle chest officer journey divers constr sust walls entirely prime protection keys clothes fait introduced americans indeed realize react poll
prev ideal wine possibly putting wearing thanks sport glad afford identity parties drag knowing regarding joseph animals extension familiar liked enable beat
minister exhib collabor quarter virtual testing transition generate native elle proposed efforts intent protest holds detail noticed requirements span cars
bron experienced remind western devices pictures impossible rail feels accident notes discovered roman budget guide incred wave restrict generation ordered
literally yeah density gain panel nella previously brown trigger kiss solo famous thro starts discussion truck critic propos batt nord innov crim remaining
windows royal vide rise delle rapid entered laws photo applications berlin arrest federal russia usual capacity cards chicago comfortable enemy updated
congress defe tout freedom virgin traffic alle depth sides artikel narrow facebook gran noise fans mach prices categ decre saturday menu academ communication
afraid animal turning lots rose helping winter investment canad fighting religious furn surprised replied insert olymp pointed messages plane television
thousands cris delay nombre skip wonderful scope manage dass recall relevant motor factors forest municip turns division disappe somewhere african institute
teacher respectively alive changing afternoon orders desire eating rough sports weren noted twice elim speech condu advance tail jeff kore leads saved uniform
businesses warn amazon lake agreement perman containing strange stupid speaking manner formed economy chosen confirm billion illustr cath worst suggested cant
align initi garden secure extended museum passion equation occasion poet adopt centre applicable visual okay opportunities shel launch conven cette hook dict
fellow philosoph adding clin fashion broke reader payment lips zone proceed maria shouldn cancer exchange photos tiny gent cells concentr championship totally
ourselves tells variables intended plays cultural scream replaced abandon neut crowd escape apache biggest transaction plenty motiv mock surprise attend fond
understood stadium competition soldiers anton accepted monitor pushed replace ride matches experiences existence thin magn wurden teeth stan unknown homes
entity compliance focused identify offering busy concerned topic trial weekend nove lett promise conduct maintain boat opposite orient exercise efficient
tradition pier conver terror invalid arab wire directory wealth hide massive extract bear links newsp visible marc boston reserved roof witness trend musical
neither positions officers violence remark photograph letters invent songs dust cluster reject wedding grav listed chief expensive recon properly anymore
taste santa talent moments extr commission modify domin plot cities nodes examples stated dangerous monday linear claims crazy representation alternative
doors appearance silence ignore colors virt remote crime creation flight warranties repeated isbn builder contrast joint external bits mike senior recorded
tall johnson sono anche relation jones bedroom magnet feelings torn relationships proud waste reduced forgot bodies sufficient dollars talked bond lights
thirty todo respond heav mixed desk teaching nerv coast beside schedule recover steel processing icon algorithm ancient combination dram blocks angeles
succeed oblig estate liqu distinct lear subsequ florida whisper crew honor setup blank pret anywhere excited warning processes youth dogs nine importance
carefully decisions crack vast faster institut annual episode delivery typically intel gonna compare apartment obviously stepped permission studied accompl
loud happening depends taught attributes dess houses reset bien explicit mail authority unable sector hang cheap enabled hier limitations studio circle laug
laughed ends fundament inher responsibility checked fault yellow salt francisco beauty magic handler numerous hole rooms buildings plate dimension blow rect
passing harry finger younger storm buying damn silver communities diet matters complic dance permissions warrant isol provider terrible implementation hearing
diss durante tasks branch politics leadership techniques creative narr winning latter requests margin allowing combined instanceof pero confidence equivalent
lang bridge treated forth accounts listening reform gate somehow layout considering premi planet premier simpl segu tables sous conference standards citizens
occurred elev chris formal organizations pray bomb mand clock buck volt films plants restaurant debut wordt greatest bigger perfectly nose craft discussed
jewish jackson lunch paying rare defense soviet australian loan committee spending sugar advent conscious symmet posts chose missed advanced funny veget
fourth grown beneath shell religion eliz welcome cycle acknow wound possibility technical fold reply decades imper depending policies italian signs publish
recognized lind relatively specifically grass causes festival weapons virginia schedul losing europ jako successfully friendly pregn binary stared
circumstances analy marg alleg selling queue seriously candidate britain barely spanish documents debug contro protocol faces evolution posted behavi dynam
scheme proto remembered incorpor prepare queen automatically sharp meat stuck planned reviews answered mexico apple identified islam committed interrupt
readonly tent lady tired aside bringing reaction absolute tone wheel administration interests pointer encounter beach enjoyed append squad medium sending
destination conflict basically calm dump claimed blind tough sept skill continues essay suppose comparison challenges papers shock dedicated correspond bull
figures andrew favour nearby perspective plastic angle funds indu drawn developing segment lies scal gentle canadian dialog articles leur stom stead prze
draft stayed fabric reput assertequals audio streets scientific auss partial choices heads nick weird represented owned typeof neighborhood resulting shadow
videos valley goto sher operating licensed hans gesch hundreds emotional egypt fasc adam laid detailed implements grid regions slot angry waited elem ratio
cream factory governing jest emphas historical lying steve measures pocket pitch natur humans simon expos apparently camb spaces acting williams fruit trait
artists absor movies dynamic integer smoke instrument fuel serial bathroom tips capable karl represents consistent begins edit mountain wondered industrial
directed exports sharing guitar confident hors shoulders kinds purposes owners chat bread compre shoes trace procedure hero marked worried serving disappoint
scot pleasure judge forever zeit waren flash troops drugs diam justice officials tomorrow fried hardly loaded fool trick framework merely edward crisis finite
compat pert teen sympt jane originally throat attacks academy incident rome italy fern silent plain pill carrying resp typical chemical relief frustr stores
bottle cheek concerns helpful coverage approximately enum evil constantly practices teachers awards substant ingred intelligence thinks personally trained
hamilton survey boundary quantum drawing volunte greg swim revealed explan gotten falling contained killing aspects iran resolution boss debt kenn finns
somewhat actor probability chart stands onder boost desper alert suite vacc thursday proved moral instant milk forma columb frequency assumed smell axis
resolve tears bother registered revolution versions noch charges manifest attached spiritual alexander seed magazine eigen asia alcohol millions chunk
launched wake guests differences beer anna yards technique hoping victory significantly practical expansion extent pued sevent colle stored sole mehr interior
shopping brings propag ireland harr admin props affected degrees interaction tuesday scatter duty answers depos packet deleg vary migr portug metadata anger
frequently viet charged accurate derived seeking trem geme columns injury headed muslim climate fake arts embed strings goods optional taylor recognize
elizabeth careful locations structures disk ships sowie reasonable moreover formula residents trib stable breaking meal phen fred capture everywhere sque
moder whenever frag theorem contents irish agency cancel superior literature basket stadt conj seiner confirmed argent struggle moon catholic struck weapon
subst instructions occas batch contra deck ignored refused criminal bell prefix immediate assigned elected tonight preced galax logic captain facts combat
explore wilson locked disabled hatte shout constructor tras carolina exhaust scroll delivered referred prospect modified excess tank guns wednesday mainly
effectively resident flying mayor colour aircraft keeps shirt gender butter classic drove reward hyper entries kingdom prompt holly painting formation disable
rein resc patterns arraylist hasta installed visited desde drew aber expressed supports commune printf prince dels recommended founded markets destroyed
abstract serie portion returning settled therm investigation retail drinking assistance intellect leon admit matching genu verify aussi suitable indicate
tracks hasn closely limits moves channels trading facilities meta estimate guest nobody twitter darkness extend burst repair fetch chap penn promote samples
greek constru universe preferred experts distingu seine fairly authors edges shooting maps covid linked powers stomach usage defend sustain updates assign
discipl bunch obama agents glanced lect patch harder desired supporting controller issued affili partners priority declared browser grande accommod suffering
logger breakfast boot contribution housing broadcast delight emergency situations familjen fundamental academic rising braz receiving judg necessarily deeply
gray coal profit advoc agric arrang flowers besk acts curve cleaning regional estimated threw awesome rows foreach routine horses requested lifted myst
improved professor duration timeout trab inspired enhance lucky facing appreciate bench lors mistake paus subs stato vehicles brill wore diagn holiday
achieved occurs nuclear surrounding juan prima southern assembly gegen tony anne thrown pump solve negoti sans edition spectrum execution readers consumer
styles execute visitors trop yesterday increases wars ford dalla strike recovery strategies rear adults jord peut ross entertain parking funding cancell
feedback pand mirror verb highlight grade brook implies enorm machines dent mole cutting tong networks belg sheet victor candidates rolled arthur mann addr
fired hence executive liquid driven copies pobl zwei concrete dreams minim employee suspect therapy anth mood decade jquery corporate appointed embar pressed
champion urban sentence regularly passage largely connections surprising strongly sist extreme dealing republican granted upload valuable suggests invited
deriv instruct courses fifty catalogue tensor stephen consists normally padding puts giant victim attended maintenance bind convent poly asks enthus suck
corporation symptoms johann html furniture lovely finds esta cock puis announce guid somebody compact organized roles hint pays hoped sail embr exceed gaze
spons torch newspaper bass hanging ears unus dressed parser sections metric vice collected abuse sees arbitr magnetic newly reprodu writers headers schema
jews labels equations medicine authorities corn environmental conn pacific uncertain belief featured touched tact eines przez fuer exciting kong versch naar
territor wrap jahre crossed stim albert signature decent faced spain resistance brian interval explo semi widely knife bund guarantee vital fought anticip
proven partir wooden provinc memories battery compens jacob quad coat michel coeff iraq parallel institutions sarah atmos brothers wanting fest forty creates
leaned ultimately lawyer facility likes entrance innoc proport arrive pairs wrapped explos zealand legit illegal tort pron forg discount poster bible northern
naturally drunk mouse continuous initially recording correctly debate permit professionals handed beskrevs anxiety heavily dispos operators votes feat
confront stronger checking birds intention covers wondering aggress dates scan navy everybody unexpected divor ease pale inga pens principle letting conducted
measured democratic indicates ending encourage holy efficiency diverse wallet earned fees pleased suffered participants legend handling assets outer blev
sleeping warranty domestic eric searching underarter approved compute ridic conclusion controlled birthday advertising resid inline informed kter
documentation brad regardless statements attitude cher whispered privacy persons generic paths worker pink donde tags loose reputation comprehens
transformation fallen marie hong sink feder quel temps ghost supplement dismiss closing vulner overwhel disag stairs eleg veter yours joke annoy cual solar
taxes facil sought bare crucial kent bike admitted spell proc acceler convin clip plugin opts slip gang dying dick layers tied alors chicken permanent peak
dear introduce causing pare breat commitment increasingly statistics ober wieder instruction blame listade aapt lewis gear burning complicated tested staring
survive cous mapping twelve grant thorough folks childhood finale shower spat antonio engaged vess electronic privile novembre controls categories georgia
ryan charlie emotion cooking attempts fitness ordinary avait illness zwischen hardware sounded piano reliable bronnen declare accord mars brazil meetings
accuracy autor ainsi bang eing upset explanation conce promised clothing sizes banks instances alongside renew waves grabbed surgery restore analyt shares
manip essentially casual engineering reaching oppon myth worden assault dual inches personality scar regime noten rural disput aver obst cass shipping
classical constructed referenties captured minimal sock equally reduction argue toler primarily algebra gathered recipe scenario yard validate temporary
consequences displ apps teil adopted femin knees oxford exposed senate sword unfortunately boxes cuando pilot desert loyal asset secondary asian staying
dataset loves velocity purchased competitive knock vend bras dirty websites indep ticket implemented bowl alter accompan doctors ingredients calculated
leather sensitive suspic anni abort walter vertical ville diplom bars stir primer welt korea vibr deeper termin ioexception divided extensive suffer heading
quietly designs lemma kevin enem synt dave succ tack awareness contemporary dozen cheese radius dimensions adds household davis casino pierre objective
michigan severe toss embarrass appeal forgotten kernel carbon empire quote mini pipe nous nervous bush peer satisfied pulling miller mile supplies pace
victoria ought patrick mountains fragment settlement furthermore drivers impression infer enforce cried begun visiting targets latin diagram partnership
convinced repeat lists grace oraz arrival fantastic convenient budd overs consumers wing atmosphere contre drama philosophy hart nurs performing confused
checks degli architecture dieser topics principles tongue percentage rice eastern recognition caut conversion ohio surely gard absence winner translation
emotions operate partie golden carlos neighb scheduled observations producer expectations writes pushing seats breast socket slave assistant trim landscape
palest sweat curious replacement calculate sessions typed submit partition shru cand particles approaches casa fifteen potentially seit acknowled ownership
describes reverse contest scored opposed merge covering honestly rarely incredible victims przy payload displayed ocean avenue attractive alice fraction
behaviour jersey revenue tres sync ancest gained momentum bonus texture languages representing contributions electron runtime secretary jahrhund threshold
concer bone hollywood awarded summary stell flesh quart indicated listener foods notion employment swing pounds participate fost publication rapidly
merchantability experiments interact roger outcome hits spark verw soci dining tech pros posit coinc references cada jordan deutsch surrounded nome underlying
educational mechanism acquired falls vertex marks energ allen engage mant improvement arrested cycl neutral jess opposition borrow avant gall guilty buried
accomp breathing subsequent precisely folder revol discrim gently dial relie stats grave recip naam directions lincoln saving territory fails introduction
vier advis protein providers soil scotland dispatch bere studying fright compr madrid wash accum fiction whereas appointment radical exclusive challenging
vida campus intense controvers landing scenes spoken pride meter bless hann inputs withdraw airport columbia chocolate alarm sake registration username hack
clubs primera brilliant difficulty scores acid reporting nights programme serves environ crash infrastructure sydney gauge commonly stations cabin shots
singing accessible canvas addresses ages choosing burned dish hind jahren billy muscle scared denote orange voices suspend scrap aggreg riding breed concert
chances scholar login soort functional subjects extraord timer athlet heaven experimental bounds excit quit universal stub bart selector possess rick unusual
bags loading cursor paused counsel armed observe permet eggs incredibly painted vietnam violent josh spir niet involves organis nacional depuis disney
restaurants baseball algun employed unityengine integration risks stro agosto stroke deals screw inev donald separated packed monte province expanded
approached impressive shame shouted maur dutch herm stretch tries disappeared crusher cambridge dopo spiel codes powder roots holl constitu figured assumption
lessons qualified reminded membership cref phrase tournament berg refuge elsewhere abandoned platz delta flour laughing wales cake crate amounts constraints
temple installation neder ibid jusqu modes hitler belt pointing persu besides legis euro utter irre meanwhile familie jason ciudad technologies evident
supreme steady monthly applying minds expertise notification deliber resist howard presentation youtube rust nations responses reveal todos payments platforms
lifetime appl argued kath synchron jumped contribute polar trois lung fifth involving sull kate interactions toronto difer liberal particle surve depression
flower waar hade centuries approval barn monde clark theoret roads rotation composed virus opinions horror statist secre strip dirt discovery substantial
demands everyday besch bulk talks scientists quantity movements happiness leaf assessment attorney vere anthony circul frances pent mate sons investors
philipp panic detection simultane listened brig abund criteria chip mining worship cole downt holes grateful europa consent colleagues enemies fluid scratch
validation completion explains anybody morgan sang passes entertainment grat minn printed franklin deleted manufacturing rely conse fishing clinical
evaluation attacked frozen rational hydro theatre offices decay marzo asleep soldier contrad wins seasons healthcare worldwide responded procedures cleared
deploy ongoing bones shrugged initialize hire tracking ceiling courage folg kelly reven disp defeat creature kennedy diego steam ignor proposal weiter
consideration believes soph matthew circuit singer astr representative comprehensive mere continuing sear enormous guerra endpoint lesson researchers
attempted defin awful lowest unlike producing faire maxim stages tang dependent exposure barcel prest observation commands eager outdoor puzz kennis regarded
fois optimal subscription legisl branches sprint flux freder shield luke unsafe telephone unlock suiv entering quando alan pregnant ersten retired composition
permitted pending agencies klik rating pennsylvania dumb creek rolling bundle golf parliament badly gemeinde niger immigr waters joining redd converted prayer
elections narrative wand wished detected municipal grey lleg currency expecting tickets bucket jacket loans kann integral characteristics manual dynamics
toile distant handled penal prominent exped bild entitled rejected memor applies pose rocks smiling efter bands collaboration engagement wings duke dove
evaluate illinois coordinates flav brands calendar uitgen tale briefly integrated cookies uitgenodigd phenomen voegen refers clinton assignment asym anderson
binding behalf breaks soap crying boots bundes floating roce bewerken pakistan greatly logging opens klikken sculpt nich injured commander receiver hopes
proxy executed animation inhab router glob beginnetje certificate soll pandemic gree roughly specify thumb unlikely periods titles bast destruction stake
identical historic entrepre tension philadelphia frames resolved tape singular personnel scalar cable jenn erst struggling throwing satisfy colorado slipped
poison ultimate flick raising transactions glance bold maintained encouraged essere hired injuries angel apolog regulations presents poetry stops tower
organic drei pound modules worn parad jimmy lands minist lighting naked designer measurement muscles genre alpha retirement healing sido gordon concerning
variant arranged colleg explicitly redistribute elder grounds signals gifts strengthen finance cuts adventure intellectual concentration guidance filling
regul delicious tons rush ladies rescue glasses favourite precision conoc picking priest pist conservative sauce occasionally drum strategic corps
considerable tous clar poem traveling ferr pharm bour measurements sensor demanded accompanied prend encoding geschichte reich myster physically managing tant
guards chamber bias bent prohib fewer lugar deserve stability assertthat lets laura brut frequent jedoch marine portugal slice insight widget requirement
ceremony physics graduate preserv shops hogy emerged drinks instantly justify transmission symbols jail craw lifestyle redirect insisted knee defeated mixture
suicide deaths listing processed tokens giorn elabor rand massachusetts schw tiene dirig transferred hunting enjoying losses loving inspect hated brush
uncomfort communicate programming consumption communications alfred prost fier featuring premium deze afghan sighed reads automatic medal atlantic assuming
undert flew tiem attach safely tempt identifier eerst reson accused basketball perf tempo logo incorrect girlfriend clouds fits pear ampl realiz sistema
beliefs irrit nouve elif meals closest routes fulfill inequ pelo shortly imagined trusted estimates logical compass wise rang trap inject satisfaction robust
charlotte inspiration analog racing nell preparing concluded loro bitter weekly tear demonstrate obsc lawrence consciousness races mismo occupied slide andy
stiff leben upgrade puede alber romantic corresponds infinite argentina coin judgment fert dall rival conform vest additionally exclus gods unidos concepts
mild supplied capabilities marry etwa grip samuel beck gallery faint plug encuent symmetry moore shifted damaged testim hiding horn pixels confusion allem
assass beam pela indones ukraine jonathan governor krist affordable cargo bruce emit dawn wisdom dens filed harris complement intens garage etern denied
ridiculous questo determin arbitrary addressed interpretation pants submitted haupt cord poverty estados tile preparation woods chef improving blink actors
survived rachel deutscher promotion classification cort officially bernard landed porn tard intensity excuse generations warned capit chop prosecut retain
instinct boundaries median horrible innovative vacation walks recalled barcelona legislation franch differently imagination bills reception balls institution
survival flavor computed viewed swimming innovation serge mathemat labour punt revers nowhere monitoring stabil pipeline radi celebrate houston beings vous
wetenschapp turk insect encore dude lapt seva miami matched diese emily fate luis existed expressions literary remarkable resulted spots genuine sorts
expenses singles operated infect italia dollar buttons metrics participation precise inch neighbors democrats cousin capac pause shaking reducing voting
ministry chen accompany equipped engines ster locale alien versus emission climbed plusieurs crossing polynom removal adams ihre benj phill wounded castle
mexican administrative conqu cheer juni encontr smoking balt sisters revel filters removing herr generator farmers overcome shake episodes bullet viene
biologie usestate speaker refr cultiv hungry excitement ende climb mistakes shapes margaret gene disturb onclick stopping restrictions shadows christians
fence luxury investigate conventional visits reflected wolf simulation theories collective coordinate electricity gathering roma cooper independence
consequence conversations andere moist rode perd szer flood intim reflection disaster humor friedrich suggestions medi seus arizona innocent moscow caps
dramatic shore russell correlation pubblic ferm affairs dancing agreements carter outstanding barbara nurse douglas nucle painful slic seinem satell collapse
threatened desperate conflic theater pleasant singapore acquis recru respective tunnel dean uncle offensive descriptor stones iphone fantasy korean orth
duties nearest disorder chile transportation chin voted legacy snap impressed deposit divid crimes insult bounded kicked awkward beim placeholder cogn sout
trash decline combine drops governments performances managers pitt mystery settle backup seinen vulnerable friendship involve corrid inequality wider quot
glen waist manchester masses chairs citt seeds democracy harvard spare groupe sender christopher prisoners crist antes susan juli diab flexible reserve towns
grund criticism politician terminal complexity locally pole equality isinstance mater slaves wrest llam virtually weights llvm cave emma geometry referee weit
burg januar constraint peters eyeb mesh cookie savings patri multip kinda franz cloth fleet humanity buch lond murm especial hosp tanto oldest roose hitting
compatible accomplish geld janvier divorce scottish refuse oktober dimin gross trat autres neat otros schol walker tube haben attendance blade manufacturer
succeeded backed hearts fraud gaming monument moins kansas gepublice juin uncomfortable dread demonstrated vertices examine therap produces photographs
threads extraordinary gepubliceerd poland guaranteed beth translate ling belongs electrical presum approximation grim characteristic prize minnesota indices
stem salv aged internation resume estado abilities brow trends austin folk ward nest junior maintaining bloody dtype bacter gradually indicating decrease
developers retr lazy assured andre industries incon retriev turkey palm grin tiempo prix deput sixt predicted manus instruments counts aimed estud piss inaug
voters packages cute leurs sorted tooth upcoming graham precious pile oliver temperatures clone eller streaming lucy calculation pixel outcomes centers
residence preserve roberts promot courts disg retreat atom roosevelt coupling marshall railway bureau possibilities summar describing verd galaxies pyobject
organisation bite seattle morph dann cats brew circles drift valent surviv uncertainty engineer horizontal germans numerical reass navigation simultaneously
harsh findings possession parsed enables orientation indians gary comun coron boyfriend inode enthusi whit disagree snapped sour infection timestamp
interviews laughter mortgage declar ligger carm vegas brick authentic monster transformed firms catalog diseases benjamin horizon cabinet vocal alexand colomb
artificial atlanta mentre estaba slept endless weakness attempting founder schwe compound conve handful defensive significance perpet caller stolen focusing
bree occasions actress twisted nicol brasil juice softly gren italiano creatures residential instagram killer johnny enterprise vacuum defect ninete regret
shar provision discussions guidelines straw burden spatial stretched typedef robot subsequently honey establishment islands variation gravity conclude
collections liver ethnic parl paragraph pedro posting racial dishes slid juillet colonel curves primo hunter famille fueron headquarters dign robin meets soit
wrapper theoretical camps helen amplit memorial lieutenant jefferson servers computers protagon forehead signing downtown algorithms hamb cust mounted
isolated orbit turb grupo hills satisfying ivan associate distract barrel invariant lieu ontario compete couples migration neighbour odds optimization hend
politicians khan shelter timing septembre couch giov liegt carpet pursue constitution arrow knocked decom venez pupp cotton acceptable rounds actively amongst
diversity employer suspected crypt oscar babies mundo libert magnitude gust grain consistently dominant substance coins nelson exempl synd prot convention
whilst danny reaches eligible cameras discipline silly referring merch susp exhibition extensions jake phones realm contributed metres gram advantages sheets
blocked panels meters rapport relaxed defines kissed invasion screens passengers beating gabriel rental shocked stein kommun cape hosted nevertheless
mechanical psychological abroad avoir separation hawai nether subtle marker hover soup availability opera morris fiber syst spite toxic apro trips plaats
convey lobby recommendations overwhelming acquire recur nast wishes nancy supporters disappointed islamic digest aggressive intelligent overflow yields sebast
utility faculty attracted mixing ruth escaped drain rings convince prod catal alias gorge dependence cruel thermal resort pregnancy projection themes funeral
caso tissue dragon comedy passenger villages lisa diver translated regia jamie punch krieg restricted grandmother sinc optical lane deutschland saison dallas
anchor reporter vegetables enforcement wisconsin condem sits calculations tipo konnte perturb warren refresh flip keyboard promoted gmin followers pepper
spray drives geldig atomic attribut nost maar renov hypothes macro fare horm hosting lattice portfolio oven momento dich entert connecting racist penalty
israeli descend belly encountered guilt damp shakespeare woke salary hein octobre janu jerry contracts affair dropping finland dort kings similarly verm
pretend dialogue publicly hoch speaks compensation partly useless deter consecut graduated austria notable journalist clay scales erste reluct daughters
manufacturers printing brows meaningful familia steep presidential afterwards struggled ugly kunst qstring griff halt mississ huvud jahrhundert grandfather
oregon habits lowered radiation costa devoted gesture dezember quoted difficulties sustainable dense ihrer firmly cout profound wilhelm flush avril propose
ranks mutual texts quasi nouveau noble clever graphics jacques finn devast fluct sciences shorter suggestion rounded tart secrets companion bibli angular
prediction tens forme stag marx dare olympic pant cops rushed initiative invite habitants quatre pendant rifle arena boards purple pills populations accent
ranges dictionary visitor identification surfaces screaming jazz newspapers strictly recovered erre expense donc sacrifice travers linux curios rage escal
alignment pentru curr beste harmony zich julia edited lucas anderen spectral importante stere melt satisfies liga tomb solely tennis sigh squeez thompson
finishing lover lesser paintings assumptions modification toilet ange sheep backward realistic fancy laser comic expr melbourne editing helic stranger exec
complain increment engaging lens barrier cups constants sweden improvements indiana hosts parker espa emphasis recurs bishop deny doub queens blur anxious
stare proposition arrangement boats slots appearing outs variations whites jury treatments profiles conspir classroom lawyers attending bored appar pont jerk
handles afghanistan boring shade plates championships cheeks eddie trains cours makeup detroit piet aria tennessee mature baker subset stanley eleven fortune
entities ordering strlen rope cigarette photography cultures declaration rhythm intersection threats sigu shed francia befind czech larry emails adapter padre
genetic acceptance wheels thoroughly ella politique campaigns tokyo albums laptop corners specialist namely scaling centro contrary striking forecast zones
simulations assh failing manif influenced weigh inventory apare proportion approaching inhabit traveled offense incent coefficients sooner ranked partially
cached balanced murray bark kirche allocated cens licenses filip trials exem advers keen bitch embedded hashmap counting verse verein hunt swift temporada
environments harvest isset determination emerging shan bronze fitting contacts firing profes ruled ensuring reck brun jerusalem republicans earl dock mall
latach segments refund recycl imperial practically catherine highway liste retrieve dominated accomplished fears seemingly accordance colonial compassion
workshop generous swap garbage fatal transparent bearing celebrated convenience mattress invisible claiming robinson notamment surf acknowledge lawn bases
exceptional quien bullshit dragged bert karen dose suggesting plac arrangements ents fucked repeatedly heating steven maryland modo tanks elite targeted
newton dried fixture profits dispar intervention functionality wrist guerre novels snapshot triumph scoring absent replacing embrace overse carrier poco
cheaper sophistic polish varied freak bust alabama neuro definitions forming nederland musik classe bottles titre straightforward opponent generating patron
rodr henri grows acted planes chronic washing barry spirits recruit cruz explaining gouver vincent punishment wright vectors banned touching barr divine aest
mack greece circular mascul designated breathe involvement publishing rubber pint mississippi progressive zusammen sean battles massage adjacent aaron
integrity chains stunning poder clusters madison forcing bobby poured mint nathan thor wherever stair blend feeding netherlands protecting nova volumes galaxy
eliminate vlad sufficiently tremend critics representatives havia mens mario aims grief categor educated elegant abril accounting predictions charity thrust
tender endl saud missouri inflation joan waved departure promises hopefully folded placing discussing occasional palace autre passionate citizen swept
popularity acres certified chron authentication nelle utiliz distinction overhead stewart transmit indirect nursing gambling doorway tren dere ante praise
emperor crystal hammer insights iowa wealthy pizza restart jewel sixty worlds haul celebration popula twist ties trag stark glory phenomenon agenda quotes
campbell manuel churches analyze expanding steal affects distributions trunk eran vocals presc attrs propriet skilled qualities causa prosper claire literal
coup volunteers liverpool augment fled strain processor notify investments exercises medication holmes posterior sixth trapped manuscript speakers climbing
awake volta habitat stata mold embargo helper encode nash exhausted grandes tommy pressing ocup venue slope datetime configure consisting eisen artistic
magical immune defaults exceptions farther stor celui venne copa legitimate unem spotted disco miguel alliance perception amsterdam streams holidays
examination mitglied whist sends pulse sulla uniqu displays announcement scattered experiencing tuple heeft chaos bail aston franchise advised stain shaped
symmetric foss bereits ligne malays oxygen underground wage delegate crypto oscill marco males mitchell ritual sacred vessel conservation ensures fprintf
anniversary durant venture fitz backing ware giovanni recipes minority reduces examined gradient vien beds intu flows affection ports lamp beneficial lined
fitted verk focuses carlo rape togg jealous repository skull switched beef appearances collins villa zona operational hockey nuts leaning haus oral essence
nazi worthy hood probe knight peaceful silk pione buzz washed ramp vaccine justin census statistical tropical craig magaz computing floors titolo anci metall
isabel lookup carries dull otto thereby insane mysterious murdered anos volunteer imgui reactions purchasing embod altogether promoting induced eerste chill
tune februar suspended hiring olympics exploring universities sony escrit corruption python chim capability retry terry vine biden ratings heal pete traged
chuck wireless junto comparing celle obtaining quar princess receives bubble demanding credentials structural wayne blanket repet exclusively arguing repub
frowned releases tast preference crushing coaching basement commons portal troubles denotes importantly relating ander grinned brooklyn schul holder trailer
decode counted vamp relate mason titled kentucky participated jennifer matrices forum sphere volunt stellar configured delayed ging scent disgust reign dozens
delhi biological corridor suits divide beta exterior finest freed fruits servants publisher copper chairman mothers jeans reveals unconscious hacer canal
equals allocation motivation fires heute orleans warmth welfare seguito yoga restored ranking pian gates implicit pope scattering allocate manhattan
interrupted gpio identifying digit floren shallow advertis secured relatives stab kont hacia antib merc purely gorgeous romance traject arise swung pockets
traditions rever divis beloved quantities talented immigration juris eaten miejsc summon gains restriction bout slavery computation armor muslims cooperation
enhanced abrupt podcast hospitals hotels wikipedia communist thigh kirk tends delet popul diesem empower dealt estad credits physician cared oficial rapp
annie stocks developer placement lavor accus sketch sentiment rendered laund nons blew commerce twin dedic differential feared invention caract delicate obra
banda kole outputs dated crap incoming observer upstairs expectation argv earliest patience buyers adjusted ruin frederick comprom encouraging beans perceived
globe alike hurried musicians underneath females peers cleveland butt asserttrue inevitable beiden cuba philippines tatto terrain crop fist zoom ruling gibt
raid freely diagnosis chips comparable analys voyage schl crush bekan einwohner dressing solved chel sealed reddit mour cleanup siglo herz genius fever
satellite beng curt documentary grasp readily cooked annoying nigeria sacrific servant barg coupled portrait dental destro hybrid solving lista evans fusion
complaint approx kilomet delivering probable runner overnight objectives colours lightly scenarios quarters appet deport menos paulo caring electro colored
consecutive toys miser fisher governed trivial occupation bord artic mientras commented triggered marcus punct achievement napole porque liability triple
secur handsome sophie kilom belonged proces tales spreading sched cater tire porch swiss brave explosion classified dublin separately banking christianity
employers analyst harass aunt angles llev wreck patrol loyalty nationale dispute miejsce developments varying creativity provisions outline cares fins heap
smallest attra selbst unset homeless johannes inhib appreciated stays alleged coding accepting luther tightly unnecessary stringbuilder abraham hugh bulgar
avoided poems charging motivated aveva flexibility racism baking attachment bajo pricing adapted collapsed bitcoin chez otro investing aboard flights
genuinely promising suoi sequences cure gardens glas taiwan inspection regulation confeder immigrants elderly cosm ignoring sensitivity engineers correl
switzerland inherit midnight esper notation universidad invitation essays confirmation tray federation reun peoples charm utilize distribute gotta blocking
bonds dice norman inspir puerto quale suppress hello crowded loads correction cooling betting implications regards amid habitantes requiring drupal lyrics
nort statue heritage dorm lever muttered intermediate watson viewing toute exhibit asympt gulf lately defining sempre clearing diameter soccer dcheck nomin
directors moderate illuminate bapt treating fino stamp buen segundo inverse broker searched nicholas swedish jego discret navigate disappear graphic seal
cement theod julie keine continent jaar crown intend masks situated participating preferences violation primitive ranging substr closure przed merged keith
defence beaten intimate productive klub pseud quelques punto diabetes personas ellen frustration sprintf bore agricultural heels vessels winds heinrich equity
collecting lifting winners stesso altri producers idiot encuentra screamed polynomial cone cited presidente resign yelled reli amen alumin shelf logs regex
punk borders flaw cinema abortion ours turner magazines locate desarroll landes senator administer gele drank ensemble champ modal sunlight muse curiosity
relativ persona wides consolid interactive energies independently absurd scholars trucks rewards inherited extens glow evaluated cleaned dece contempl
acquisition sectors trabaj wang wend cameron immer distinguish privilege delighted deployment contributor threatening regiment declined historia withd tossed
jumping manually norway fascinating byla invoke consistency exploration foram compliment senses clas highlights dessen skulle overview blast enthusiasm
characterized spectra honour phases surprisingly sexy iteration infant sofa lauren devient ukrain spawn roth cattle styled lanc churchill urge baron devil
januari halfway encoded sore orden allies competing screening adequate wyst kwargs compiler mainstream erhielt vain mejor streak sophisticated syria caroline
cycles medieval missions phoenix sampling dismissed judges lion locals dici authorized keyword entrepreneur vancouver acknowledged tourist gebru marcel
anonymous tours lonely reviewed nerve linda decis spokes qued opponents tyler publications remainder collision harrison workplace consume avoiding charts
sheer angl campo lecture baltimore lasted discrimination titel diagnostic giornata sara rosen ralph wordpress picks representations countless bened longest
mechanisms heter athletes periodic maid swear wiped graphs thesis sensation deel discre respected fram specialized complaints disse consumed patent visibility
sach cyber blake bloom shah inclusion manera efficiently neil formats fonction caval hely admission booking bland submission distinguished arrange aunque
inserted tactics tram parish raymond contempor desires miner qualify derni holland hamiltonian thailand relieved oklahoma julian indent flame shifts caracter
maine aligned particul hypothesis lemon abol milan consid circa nuevo mediterr turkish evolved hanno closet stride epid attacking vita stating envelope
volatile toggle defending mong refriger parked lighter registry testimony harper compiled graf hallway norte loren convergence valor utah natal modest proxim
edific queries pine beast determining junk creep portions stevens guided imprison unity mayo faded widespread negro catching cere illegalargument portland
stuart penis brutal lease equipo sentences haar households unders accompanying epic lloyd copied psychology epoch kinder completing presid nested archive
effectiveness incorporated toujours aller souls interven schemes witch merchant infan spher addiction registers penetr prescription trunc userid agricult
recipient yang grinding armen naval selon districts shouting sect dello fighter divisions exponent jokes substitute seam mundial frightened otras admiral tijd
egyptian czas tackle pecul preserved comprend mondiale prow belonging accommodate louise damit shitty believing inhabitants colombia murphy tremendous
swallowed anys deadly alaska scary secondo heroes veteran behaviors spectacular demo serialized meditation coefficient xviii adoles clause connecticut delen
suited backs andrea propaganda forgive operates lingu collar shoe legally builds quer bacteria magnific prisoner dennis surge wald warnings quadr eins
adoption wanna derive denver jessica stalin fils attraction nineteenth maggio dummy neces overseas corrupt interpreted wages herbert registr morte composite
iterator initialized poorly hannah strikes conflicts surg historian libraries fict blessed fork negotiations genus controlling perry indul ehemal amplitude
bach photographer invested prolong carb nixon neur corporations deliberately febr provincia indication pistol rund sehr eighteen todd organisations genes
todas illustrated arriving excessive traits sank dentro atoms eval distances bekannt conclusions passive gaussian stagione jeremy desperately verl arist
lasting elementary louisiana bruno evangel likelihood breeze dylan biographie suppliers tablet subm fernando nouvelle strangers sanct harold muham backwards
backend deemed accurately transc broadway grud namen shifting mentally calories consensus objet elaborate snake refres reflects kurt pied expedition owen
utterly arbe breasts hunger verschied spraw wasser mechanics remarks painter haut veloc compte witnessed hurry arnold lambda answering olive spont intervals
triangle rally gand santiago realised earnings silently singh revolutionary chrom anterior indonesia sixteen throne audiences ihren kidn champions plat viii
scientist tier shaw establishing indicator spine teles packaging productivity degener dough clue meille tendency relay designers bicy masters alternatives
countr slim doit aires concentrate negl gott studios taxi urged anom tarde seized deciding listeners planted vendor measuring necessity rivers laboratory
reproduce notebook reasonably revealing conviction alternate canonical hamburg influential bolt saudi cerca decorated staat competitors diamond mobil ludwig
clinic fract pets addressing ersch communes commut voltage fame casting engl intro clicking flames randomly parks murmured reasoning meer typing happily
oracle equilibrium desktop gill questa consisted hesitated wenn controversial anch cler diana freud challenged seated smiles cracked imposed protests wounds
secolo founding retro potatoes tilt unters impat repairs ferd azure pagina obligation persistent certification skirt discrete teas audit whoever bald inferior
leak mans companions accessed posto pursuit grocery normalized trauma autumn sovere menschen gentleman subur ceremon outfit agriculture springs django tecn
bean buyer settembre wives marca descent hugo consultation erano lovers virtue viewers overlook provin tiles argc templates weitere toll correspondence
molecular chemicals rendering martha decides florence anders affiliate revision fiscal dependencies rack radar vivid likewise campeonato michelle mysql
cancelled rebell composer deserves ohne practition indoor configurations meth blown deven stam plugins travelling autonom considerably ladder hast sele
anticipated elseif blues filtered auction sucks hudson femme petition bears hollow complained mapped initiatives owns dispon mush erfolg norweg stalk
extracted accommodation intentions concentrated utilis compris rated rena peque unused emissions provid civilian achieving openly belgium stagger geoff guides
principale ruined sliding octubre boom activation entertaining protective midst trouve greed suspicious deputy funded tract statt fights prototype lungs dive
diagonal preview britann farming kills carib gaining noting barb syntax pere retval simplicity reinforce diffusion disorders helpless compression upward
blockly bride isolation regulatory salad conspiracy batteries aggregate destruct fourteen bothered mism resting pars idle deren diary vague marginal metro
earning endorse beard neutr ambit leonard dale verified venezuela descriptions valued chapters clarity tourists tribe advocate rigid congreg startup deadline
begann calci incons rubbed synchronized unfair societies poker locks reconc maurice bleeding derivative crushed temporarily coaches kyle sohn creator erik
seiz dimensional preval determines volk colin imply toutes eternal bankrupt failures containers conced septiembre lado compatibility mare chick organize
economics ancestors scrub labeled switching ridge giugno charming bugs lightning lengths tragedy abundance evac recib foolish despair compromise personen
investigated exclude televis pulls accordingly formally lily treasure disclaimer selecting porte assure frustrated escort bend jewelry stockholm arrays warner
shaft cann pittsburgh gennaio printer damages isaac technically tricks needing rehe reminder shiver struggles genom gloves inclusive mama renamed compile
draws nail transit compress purchases performs demol commence cush muhammad netflix refugees birmingham introducing scholarship departments malaysia claud
numpy projected reminds slower montreal detective rosa seventh adaptation jours supers accessories distress goog farmer asshole molto propri algo congr
chemistry animated drums programa anime needle inclu stepping einstein neural ubic facilitate worm spouse survivors cognitive onde enabling societ clan
excluded thunder entropy fastest vienna flowing affirm hips cannab sticks curriculum retained extending jeho forests bahn continuously jenny ambig destin
commod garlic dramatically twee youngest cage amateur disability revenge courtesy blob prints proves utils terra mineral warrior safer comune hierarchy mercy
maggie sustained buenos dealer reporters peculiar supplier rolls preg reyn surrender contributing decimal township terrorist pearl pillow grades numero
centered rhet laundry estimation wholes constitutional publi dicembre chrome appel advise anten broader junio wool hatred exagger feas jsou chant shir
associations tires dash edinburgh invented hindu urgent detector altered membr nutrition sylv enumer mines litter swallow deutschen domains mcdonald candle
plural sharply candy kilometres powered bernie ernst rebecca suffix julio provincial appreciation cricket torture outbreak preventing madre retire fais
remembering alban workout paste otra sierra sera proposals tenant emerge witnesses watches careers faithful recommendation origins spinning bombs contributors
nasty drap budapest welcomed wagon embarrassed harvey enjoyable dashed sebastian buddy reste parseint chase homme squeezed possessed attributed prospects
surveillance cryst jama intimid resent nasa pode responding blowing hoff civilization conscience richmond updating militar pseudo behave distinctive
journalists spun durable twentieth selfish decid psychiat grants accepts systematic ausge dialect mistaken gebiet mannschaft reed cough lamb surviving sway
newer exemple litt fick javascript homework wells enero reagan compelling tribes tostring harmful scripts assembled toast tutti bezeichnet regener toda
ethical workshops roche impacts portable relev combinations rejo traces opacity emotionally joel legendary ensuite helmet territo segunda invoked valueerror
compilation palmar influences tucked pension generates incap clicked easter obligations expose amanda guessed leip hughes wahl formerly strang londres elbow
hawaii steht damned packets werk elevator remem entonces sympathy befindet musician listop felix carved nicely nieder modifications balcon dependency vanished
fighters defens curv rogers gratitude denmark immense prevented foam mercedes incorporate wasted complaining warriors conten machinery technological gras
minimize prac klein fade wallace footage entstand nails capitalism garc suspension infected therapist cidade bump handy temporal shining fran nurses betray
sensible thirteen noah appendix recher dernier partido maximal ultra tegen baseline arbitro kall brains hostile marble andra documented moses diagnosed xbox
seventy noviembre philippe sage unpre fortunately apost ellos insist inspire unhappy imported carriage misunder imagin crowds comed ranch lacking submar lanz
obten downstairs jesse puls schaus deployed marvel rude niveau desp talents raises editorial mandatory synthetic gown harmon liberty prayers mise confusing
leap arrives thats glimpse explored meantime raison existe caution gilbert limitation retour commonwealth gewann miserable networking ottobre sede desen parc
rico vern viagra overlap questioned permanently quella colleges disappointment luft transitions seller febbra febbraio arom claude uefa victorian fixme
samsung doctrine mediterranean vault sedan heated frankfurt reserves tobacco fragments booth cruise testament leop noon terrified verification datasets miem
uuid brend stern denom accidents packing whisk luego rectangle hooks neglect sober rested tastes confess diciembre absorption zach freeze calc wien surn
functioning jorge periodo patches convex lebens schon lied aspir breakdown designing angela confer interference absorbed vall deer graz unre siendo simpler
hass mois activated internacional mittel enters sally logged kaiser expend brass melod attitudes bamb migrations polite luglio predecess maker implementing
duplicate logan nonsense squadron overl beautifully gian papa caribbean sniff incidents duck chelsea pilots traded beijing gregory inclined kamp marian fierce
theft gouvernement ruby monaster approximate towel siblings outrage mitt weed crops slammed trailing biography appealing sung unos transm dignity alberto
facial bunk turno portuguese questioning disadv darwin mobility barriers aging farms russians costume mathematical nominated restoration unfortunate intact
provoc conting doug tops artwork artillery arabia sdvalue dakota cottage wherein tutorial scre sweep predomin commanded withdrawal seeks consulting lars
critique circulation landsc herman discour steph tolerance sticking spencer slides edwards cents ingen saddle slov shiny scrut annually arkansas gleich
perfection shorts justified stripped ecosystem treats stance pity chand continually daddy nightmare efect memcpy glasgow furono kindness competed disgu
stuffed hilar stressed loader reconstruction understands chaque prejud cuatro sidewalk rugby financing comply rushing presenting petit allerg worrying mamm
operand realise assumes quand mono blessing eyebrows modeling greeted pedest aument speeds syndrome astronom aprile gioc comport variance realizing estar sost
andr rede toes advances newest phrases manufactured peint upright mast onchange debris grap prevention exotic eliminated navig renown walt foster realization
miracle observable magnificent dorf hillary laying encryption smelled suscept carn marshal relaxation varieties gaps stole hampshire initialization josef
goodness cope ignorance brist paras accidentally tand shipped usize carr precip digging mull xiii peas foul travels stefan memorable nina highlighted memo
nevada drawer priests hommes instructor spett sleeve strongest nicole inwon depressed arte combining pollution phillips peripher italien repo pref earthqu
hecho deserved supportive irrelevant ctrl comerc ripped francesco anytime automated drawings enhancement nintendo salvador bennett pueden crashed denen quebec
blinked voce coastal sensors illusion duncan affecting napoleon compt profitable viable luminos affiliates ebenfalls corrected vendors customs activate blogs
brace strat tide brigade aliment achievements suspicion touchdown denomin aleks prevents shine clutch notably miche amely rodz klass destac clara frequencies
febrero stumbled prey medio ernest marcatori cancellation bryan libre sandy marina kultur explode limiting presumably quinn cuenta varies fluctuations
warehouse corrections fals controversy curse ignorant aesthetic zent vars socks imped neue dispers frau teens roberto teenager loudly adventures molly
halloween bitmap rebel radial assignments altre flies droit thickness enjo dwell homosexual philos veterans berkeley wildlife keywords medications jamais
jackie ordin utilized severely libro butler puzzle orchestra alto ancora decomposition appetite comenz initiated sometime geometric proceedings buffalo blacks
custody tattoo recuper thou colony stanford souvent apartments manifold coalition wheat strengths plasma projet smoothly popped rott sotto georges gruppo
instrumental settimeout practicing ronald agrees denoted interviewed xvii positioned overwhelmed reprezent expects marijuana bren begg nahm interrog shelves
frauen sergeant donne touches vale institutional mons ambitious nonetheless backpack surroundings moisture traders peru priorities pronounced expans energet
sver lust surveys vista depicted occurring sandwich minut tunn scarc trails romans depress resigned tibet franco injection praised commissioned cinq joshua
summit curl visa resur absorb planets jahrhunderts neuen ejempl considers arrog hace contacted unple sponsored trainer fixing haber voll membres remarked yale
releasing imports arqu rangers imaginary specialists hoof sadly leverage afin chopped dabei lgbt orts parti bachelor seth liable inaugur shanghai relaxing
obey airlines celt worries archae brushed structured homem sucked zomb seas tense havet pierws tragic confidential kenya consultant utilizing vintage membre
tracing loops archives stove gemeente teaches nebo valentine spel participant gast blond saves politiker hern bever incluy empt queensland alley democrat
travail recognised jung roland convicted mari luxem staats scandal individually splitting arising fres groom canon abruptly afterward palestinian countryside
fortunate buffers remot proptypes easiest invas blanc cohen destroying filing integrate slaughter longitud chunks unemployment slowed outlined ikke workspace
kicking embedding analyzed coupe favorites silva anderem honom spoon vagy analytics peaks lawsuit disrupt mend nerves doubts aster bangl ipad conducting
harbor fifa
""".split()
